"""Test that single-shuffle validation produces the same results as two-shuffle validation."""

import pytest
from pyspark.sql import functions as F

from spanbook.operators.intervals import (
    classify_periods_single_shuffle,
    classify_periods,
)
from spanbook.operators.skew import find_hot_keys
from spanbook.plans.leave.template import validate, validate_in_bulk
from spanbook.sources.landed import read_table
from tests.support import assert_same_rows, largest_partition_share


@pytest.mark.parametrize("batch", [[], ["upload_id"]])
def test_bulk_validation_matches_standard_validation(spark, tables, batch):
    template_df = read_table(spark, tables.folder, "leave_template_rows")
    assert_same_rows(validate_in_bulk(template_df, batch), validate(template_df, batch))


@pytest.mark.usefixtures("plain_shuffles")
def test_rows_are_shuffled_once(spark, sample_tables, capsys):
    validate_in_bulk(
        read_table(spark, sample_tables.folder, "leave_template_rows")
    ).explain()
    assert capsys.readouterr().out.count("- Exchange") == 1


@pytest.mark.usefixtures("plain_shuffles")
def test_hot_key_is_distributed_across_partitions(spark):
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 99 > 0, F.col("id") % 999)
    start = F.date_from_unix_date((F.col("id") % 701).cast("int"))
    periods_df = spark.range(20_000).select(
        key, start, start + (F.col("id") % 97).cast("int")
    )
    periods_df = periods_df.toDF("key", "period_start", "period_end")
    classified_df = classify_periods_single_shuffle(
        periods_df, "key", find_hot_keys(periods_df, ["key"])
    )
    assert_same_rows(classified_df, classify_periods(periods_df, "key"))
    assert largest_partition_share(classified_df) < 0.3
