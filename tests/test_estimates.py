"""Tests for sketch error bounds and sampling guarantees."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spanbook.jobs.load_sql import REJECT_LEDGER
from spanbook.plans.leave.balances import USAGE_QUANTILES, approx_usage_quantiles
from spanbook.plans.leave.rejects import (
    SAMPLE_SIZE,
    reject_review_sample,
    sample_rejects,
)
from spanbook.plans.leave.uploads import approx_people_counts
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture(params=["medium", "odd"])
def tables(request):
    return request.getfixturevalue(f"{request.param}_tables")


def test_approx_people_counts_are_within_five_percent(spark, tables):
    emails_by_month = tables.sql(
        """SELECT date_trunc('month', uploaded_at)::DATE, list(email_empleado)
        FROM leave_template_rows GROUP BY ALL ORDER BY 1"""
    )
    expected, cumulative_emails = [], set()
    for month, emails in emails_by_month:
        distinct_emails = set(emails) - {None}
        cumulative_emails |= distinct_emails
        counts = [
            pytest.approx(len(group), rel=0.05)
            for group in (distinct_emails, cumulative_emails)
        ]
        expected.append((month, len(emails), *counts))
    assert (
        sorted(collect_tuples(approx_people_counts(spark, tables.folder))) == expected
    )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, tables):
    usages_by_year = tables.sql(
        """SELECT year(period_start), list_sort(list(days_taken / days_granted))
        FROM leave_balances
        WHERE period_start IS NOT NULL AND days_taken IS NOT NULL AND days_granted > 0 GROUP BY 1"""
    )
    actual = {
        row.start_year: row
        for row in approx_usage_quantiles(spark, tables.folder).collect()
    }
    assert len(actual) == len(usages_by_year)
    for year, usages in usages_by_year:
        n = len(usages)
        assert actual[year].n_rows == n
        for name, q in USAGE_QUANTILES.items():
            allowed = {
                u
                for rank, u in enumerate(usages, start=1)
                if abs(rank - q * n) <= n / 100 + 1
            }
            assert actual[year][name] in allowed


def test_review_sample_is_stratified_subset_of_reject_ledger(spark, odd_tables):
    ledger = defaultdict(set)
    sampled = defaultdict(dict)
    for *period, reason in odd_tables.sql(REJECT_LEDGER):
        ledger[reason].add(tuple(period))
    for reason, draw_no, *period, size in collect_tuples(
        reject_review_sample(spark, odd_tables.folder)
    ):
        assert size == len(ledger[reason])
        sampled[reason][tuple(period)] = draw_no
    for reason, periods in ledger.items():
        assert sampled[reason].keys() <= periods
        assert sorted(sampled[reason].values()) == [
            *range(1, min(len(periods), SAMPLE_SIZE) + 1)
        ]


def test_sampling_is_unbiased_and_deterministic_per_seed(spark):
    date_col = F.date_from_unix_date(F.col("id").cast("int"))
    ledger_df = spark.range(9_000).select(
        F.when(F.col("id") < 3_000, "placeholder").alias("person_email"),
        date_col.alias("period_start"),
        date_col.alias("period_end"),
        F.lit("BAD_PERIOD").alias("reason"),
    )
    sample = collect_tuples(sample_rejects(ledger_df, size=900, seed=1))
    assert Counter(row[2] for row in sample)["placeholder"] == pytest.approx(
        300, abs=50
    )
    assert_same_rows(sample_rejects(ledger_df.repartition(3), size=900, seed=1), sample)
    assert set(collect_tuples(sample_rejects(ledger_df, size=900, seed=2))) != set(
        sample
    )
