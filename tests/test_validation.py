"""Tests for validating leave periods within a single batch."""

from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spanbook.plans.leave.template import valid_periods, validate
from spanbook.schemas import TEMPLATE_PERIOD_KEY
from spanbook.sources.landed import read_table
from tests.brute_force import candidates
from tests.support import assert_same_rows, day, create_df

# Maps each email to its 2024 periods as (start, end, expected verdict).
CASES = {
    "alone": [("01-01", "12-31", "OK")],
    "repeated": [("01-01", "12-31", "OK"), ("01-01", "12-31", "OK")],
    "one day": [("01-01", "01-01", "BAD_PERIOD")],
    "no dates": [(None, "01-01", "BAD_PERIOD"), ("01-01", None, "BAD_PERIOD")],
    "bad one inside": [("01-01", "12-31", "OK"), ("06-01", "03-01", "BAD_PERIOD")],
    "bad one at the start": [
        ("01-01", "12-31", "OK"),
        ("01-01", "01-01", "BAD_PERIOD"),
    ],
    "touching": [("01-01", "01-10", "OVERLAP"), ("01-10", "01-20", "OVERLAP")],
    "adjacent": [("01-01", "01-10", "DUP_YEAR"), ("01-11", "01-20", "DUP_YEAR")],
    "nested": [("01-01", "12-31", "OVERLAP"), ("03-01", "03-31", "CONTAINED")],
    "same start": [("01-01", "01-10", "CONTAINED"), ("01-01", "01-20", "OVERLAP")],
    "same end": [("01-10", "01-20", "CONTAINED"), ("01-01", "01-20", "OVERLAP")],
    "two inside": [
        ("01-01", "12-31", "OVERLAP"),
        ("02-01", "02-10", "CONTAINED"),
        ("05-01", "05-10", "CONTAINED"),
    ],
    "rivals already out": [
        ("01-01", "01-20", "OVERLAP"),
        ("01-10", "01-30", "OVERLAP"),
        ("06-01", "06-30", "OK"),
    ],
    "": [("01-01", "01-10", "OK")],
    "ALONE": [("06-01", "06-30", "OK")],
    None: [
        ("01-01", "01-20", "NO_KEY"),
        ("01-10", "01-15", "NO_KEY"),
        (None, None, "BAD_PERIOD"),
    ],
}


def in_2024(month_day):
    return month_day and f"2024-{month_day}"


def template(spark, rows):
    return create_df(
        spark, [(None, None, None, *row) for row in rows], "leave_template_rows"
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = [
        (email, in_2024(start), in_2024(end))
        for email, periods in CASES.items()
        for start, end, _ in periods
    ]
    return validate(template(spark, rows)).collect()


@pytest.mark.parametrize("email", CASES)
def test_assigns_expected_verdict(verdicts, email):
    assert_same_rows(
        [
            (row.period_start, row.period_end, row.verdict)
            for row in verdicts
            if row.person_email == email
        ],
        {
            (day(in_2024(start)), day(in_2024(end)), verdict)
            for start, end, verdict in CASES[email]
        },
    )


def test_duplicate_year_check_uses_start_year_only(spark):
    rows = [("a", "2023-12-01", "2024-01-10"), ("a", "2024-02-01", "2024-03-01")]
    assert valid_periods(template(spark, rows)).count() == 2


def test_deduplicated_period_takes_all_values_from_one_row(spark):
    period = ("a", "2024-01-01", "2024-12-31")
    rows = [(*period, "15", "9", "6", "1"), (*period, "20", None, "1", "0")]
    (validated_row,) = validate(template(spark, rows)).collect()
    assert validated_row[3:] == (20, None, 1, False, "OK")


@pytest.mark.parametrize("batch", [[], ["upload_id"]])
def test_valid_periods_matches_rows_with_ok_verdict(spark, odd_tables, batch):
    template_df = read_table(spark, odd_tables.folder, "leave_template_rows")
    assert_same_rows(
        valid_periods(template_df, batch),
        validate(template_df, batch).filter("verdict = 'OK'"),
    )


QUARTERS = st.integers(0, 16).map(
    lambda quarter: date(2020, 1, 1) + timedelta(91 * quarter)
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([None, *"abcdefgh"]), QUARTERS, QUARTERS), min_size=30
    )
)
def test_assigns_one_verdict_per_period_and_matches_brute_force(spark, periods):
    raw_rows = [(email, str(start), str(end)) for email, start, end in periods]
    validated_rows = (
        validate(template(spark, raw_rows))
        .select(*TEMPLATE_PERIOD_KEY, "verdict")
        .collect()
    )
    assert_same_rows([row[:3] for row in validated_rows], set(periods))
    assert_same_rows(
        [row[:3] for row in validated_rows if row.verdict == "OK"], candidates(periods)
    )
