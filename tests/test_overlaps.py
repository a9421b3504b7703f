"""Tests for overlap counts, day coverage and overlap resolution against brute-force Python."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from spanbook.operators.claimed_days import count_newly_covered_days
from spanbook.operators.newest_wins import resolve_overlaps_by_recency
from spanbook.operators.overlap_counts import count_overlaps
from spanbook.plans.leave.conflicts import overlap_newest_wins
from spanbook.plans.leave.template_sql import TYPED_CTES
from tests.brute_force import covers, periods_overlap, newest_wins
from tests.support import assert_same_rows, counting_jobs, create_df

SCHEMA = "person string, period_start date, period_end date, sent bigint"


def span(start_offset, days):
    """Return a period near 1970, so tests cover both negative and positive epoch days."""
    start = date(1969, 6, 1) + timedelta(start_offset)
    return start, start + timedelta(days)


@pytest.fixture(scope="module")
def people():
    """Return each person's distinct periods in upload order."""
    rng = random.Random(0)

    def generate_periods(count, window_days, max_length):
        spans = [
            span(rng.randrange(window_days), rng.randint(1, max_length))
            for _ in range(count)
        ]
        return list(dict.fromkeys(spans))

    return {
        "dense": generate_periods(150, 20, 12),
        "wide": generate_periods(60, 900, 300),
        "chain": [span(2 * i, 2) for i in range(45)],
        "nest": [span(-depth, 2 * depth + 1) for depth in range(30)],
        "open end": [span(5, 3), span(0, 47_000)],
        "single": [span(0, 1)],
    }


@pytest.fixture(scope="module")
def rows(people):
    periods = [
        (person, *dates) for person, periods in people.items() for dates in periods
    ]
    return [(*period, sequence) for sequence, period in enumerate(periods)]


def test_overlap_counts(spark, people, rows):
    expected = []
    for person, periods in people.items():
        for period in periods:
            others = [other for other in periods if other != period]
            flags = [
                (periods_overlap(period, b), covers(b, period), covers(period, b))
                for b in others
            ]
            expected.append((person, *period, *map(sum, zip((0, 0, 0), *flags))))
    assert_same_rows(count_overlaps(create_df(spark, rows, SCHEMA), "person"), expected)


def test_each_covered_day_is_counted_once(spark, rows):
    covered_days, expected = defaultdict(set), []
    for person, start, end, sequence in rows:
        new_days = (
            set(range(start.toordinal(), end.toordinal() + 1)) - covered_days[person]
        )
        covered_days[person] |= new_days
        expected += [(sequence, len(new_days))] if new_days else []
    assert_same_rows(
        count_newly_covered_days(create_df(spark, rows, SCHEMA), "person", "sent"),
        expected,
    )


@pytest.mark.parametrize("settled_first", [9, 1_000])
def test_overlap_resolution_is_independent_of_first_pass_size(
    spark, people, rows, settled_first
):
    retained = {
        person: newest_wins(periods[::-1]) for person, periods in people.items()
    }
    assert_same_rows(
        resolve_overlaps_by_recency(
            create_df(spark, rows, SCHEMA), "person", ["sent"], settled_first
        ),
        [(*row, row[1:3] in retained[row[0]]) for row in rows],
    )


def test_job_count_does_not_scale_with_overlap_chain_length(spark):
    def count_jobs(chain_length):
        chain = [("one", *span(2 * i, 2), -i) for i in range(chain_length)]
        with counting_jobs(spark) as get_job_count:
            resolved_df = resolve_overlaps_by_recency(
                create_df(spark, chain, SCHEMA), "person", ["sent"]
            )
            assert_same_rows(resolved_df, [(*row, row[3] % 2 == 0) for row in chain])
            return get_job_count()

    assert count_jobs(20_000) <= count_jobs(2_500) + 2


def test_resolves_overlapping_template_periods(spark, tables):
    newest_first = tables.sql(f"""WITH {TYPED_CTES}
        SELECT person_email, period_start, period_end, row_id FROM typed
        WHERE person_email IS NOT NULL AND period_start < period_end
        ORDER BY uploaded_at DESC, row_id DESC""")
    row_ids = defaultdict(dict)
    for email, start, end, row_id in newest_first:
        row_ids[email].setdefault((start, end), row_id)
    expected = []
    for email, periods in row_ids.items():
        retained = newest_wins(periods)
        overlapping = [
            a for a in periods if any(a != b and periods_overlap(a, b) for b in periods)
        ]
        expected += [
            (email, *dates, periods[dates], dates in retained) for dates in overlapping
        ]
    assert_same_rows(overlap_newest_wins(spark, tables.folder), expected)
