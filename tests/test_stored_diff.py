"""Tests for diffing templates against stored rows when many employees share one email."""

from datetime import date, datetime

from spanbook.plans.leave import review
from spanbook.plans.leave.review_sql import TEMPLATE_STORED_DIFFERENCES
from tests.support import Tables, assert_same_rows


def test_diff_avoids_join_fanout_for_shared_email(spark, tmp_path, monkeypatch):
    years = [(date(year, 1, 1), date(year, 12, 31)) for year in range(2000, 2020)]
    template_rows = [
        (email, *map(str, year), "15") for email in ("", "ana") for year in years
    ]
    stored_rows = [(n, *years[n % 20], 15 + n % 2) for n in range(0, 301, 15)]
    tables = Tables.write(
        tmp_path,
        leave_template_rows=[
            (n, 1, datetime(2025, 7, 1), *row) for n, row in enumerate(template_rows)
        ],
        employees=[(n, " " * (n % 3)) for n in range(300)] + [(300, "ana")],
        leave_balances=[
            *stored_rows,
            *stored_rows[:3],
            (7, date(1990, 1, 1), date(1990, 2, 1)),
            (8,),
        ],
    )
    original_compare = review._compared
    compared_counts = []

    def compare_spy(template_df, stored_df):
        compared_counts.append(template_df.count())
        return original_compare(template_df, stored_df)

    monkeypatch.setattr(review, "_compared", compare_spy)
    result_df = review.template_stored_diff(spark, tables.folder)
    assert_same_rows(
        result_df, tables.sql(TEMPLATE_STORED_DIFFERENCES, result_df.columns)
    )
    assert compared_counts == [40]
