"""Tests that joins and ordered windows stay correct and evenly partitioned under data skew."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from spanbook.operators.intervals import classify_periods
from spanbook.operators.sequences import Next, Previous, Sequences, SumBefore
from spanbook.operators.skew import (
    find_hot_keys,
    find_hot_keys_after_explode,
    salted_join,
)
from tests.support import assert_same_rows, create_df, largest_partition_share

# Eight partitions would ideally hold an eighth each; the hot key alone has half of the rows.
MAX_PARTITION_SHARE = 0.3


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 99 > 0, F.col("id") % 999)
    return spark.range(20_000).withColumn("key", key)


@pytest.fixture
def partners(spark):
    return create_df(
        spark, [(key, -key) for key in [0, *range(900)]] + [()], "key bigint, n int"
    )


def test_only_keys_above_skew_threshold_are_hot(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert_same_rows(
        skewed.filter(hot_keys.holds_row()).select("key").distinct(), [(0,)]
    )
    assert not find_hot_keys(skewed, ["id"])
    assert not find_hot_keys(skewed.filter("id < 100"), ["key"])


@pytest.mark.usefixtures("plain_shuffles")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, partners, how):
    joined_df = salted_join(
        skewed, partners, ["key"], how, find_hot_keys(skewed, ["key"])
    )
    assert_same_rows(joined_df, skewed.join(partners, "key", how))
    assert largest_partition_share(joined_df) < MAX_PARTITION_SHARE


def test_salted_inner_join_supports_skew_on_both_sides(skewed):
    left_df = skewed.filter("id < 200")
    right_df = left_df.withColumnRenamed("id", "other")
    hot_keys = find_hot_keys(left_df, ["key"], min_rows=10)
    assert hot_keys
    assert_same_rows(
        salted_join(left_df, right_df, ["key"], "inner", hot_keys, hot_keys),
        left_df.join(right_df, "key"),
    )
    with pytest.raises(ValueError, match="copied rows would show"):
        salted_join(left_df, right_df, ["key"], "left", hot_keys, hot_keys)


@pytest.mark.usefixtures("plain_shuffles")
@pytest.mark.parametrize("hot_key", ["kiosk", None])
def test_sequence_scan_is_correct_across_partition_boundaries(spark, hot_key):
    rng = random.Random(0)
    rows = [
        (
            rng.choice([hot_key, hot_key, "counter", str(rng.randrange(300))]),
            datetime(2025, 3, 30) + timedelta(microseconds=rng.randrange(500)),
            row_id,
            row_id if rng.random() < 0.004 else None,
        )
        for row_id in range(6_000)
    ]
    df = create_df(spark, rows, "key string, at timestamp_ntz, id bigint, value bigint")
    value = F.col("value")

    scanned_df = Sequences(df, ["key"], ["at", "id"], min_hot_rows=100).scan(
        df, before=Previous(value), after=Next(value), total=SumBefore(value)
    )

    non_null_rows = sorted(
        (row for row in rows if row[3] is not None), key=lambda row: row[1:]
    )
    expected = []
    for row in rows:
        preceding = [
            other[3]
            for other in non_null_rows
            if other[0] == row[0] and other[1:3] < row[1:3]
        ]
        following = [
            other[3]
            for other in non_null_rows
            if other[0] == row[0] and other[1:3] > row[1:3]
        ]
        expected.append(
            (*row, [None, *preceding][-1], [*following, None][0], sum(preceding))
        )
    assert_same_rows(scanned_df, expected)
    assert largest_partition_share(scanned_df) < MAX_PARTITION_SHARE


@pytest.mark.usefixtures("plain_shuffles")
def test_classify_periods_distributes_hot_key_across_partitions(skewed):
    start = F.date_from_unix_date((F.col("id") % 701).cast("int"))
    end = start + 1 + (F.col("id") % 97).cast("int")
    periods_df = skewed.select(
        "key", start.alias("period_start"), end.alias("period_end")
    )
    assert (
        largest_partition_share(classify_periods(periods_df, "key"))
        < MAX_PARTITION_SHARE
    )


def test_detects_hot_keys_after_explode_from_source_sample(spark):
    input_counts = []

    def explode(df):
        input_counts.append(df.count())
        return df.selectExpr("explode(array(-1, 2 * id, 2 * id + 1)) AS key")

    source_df = spark.range(100_000)
    hot_keys = find_hot_keys_after_explode(explode, source_df, ["key"])
    assert sum(input_counts) < 10_000
    hot_keys_df = explode(source_df).filter(hot_keys.holds_row()).distinct()
    assert [row.key for row in hot_keys_df.collect()] == [-1]
