"""Tests for intermediate results: scratch file cleanup, lookup joins and sequential IDs."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest

from spanbook.operators import skew
from spanbook.operators.numbering import with_sequential_ids
from spanbook.sources.scratch import (
    materialise_with_cleanup,
    materialise,
    shared_folder,
)
from tests.support import Stopped, assert_same_rows, largest_partition_share


def list_scratch_files(spark):
    return set(Path(urlsplit(shared_folder(spark)).path).rglob("*.parquet"))


def test_materialise_with_cleanup_keeps_only_result_files_and_preserves_conf(spark):
    def materialise_then_fail():
        materialise(spark.range(5))
        raise Stopped

    files_before = list_scratch_files(spark)
    conf_before = spark.conf.getAll
    with pytest.raises(Stopped):
        materialise_with_cleanup(spark, materialise_then_fail)
    result_df = materialise_with_cleanup(
        spark, lambda: materialise(spark.range(5)).filter("id > 2")
    )

    assert_same_rows(result_df, [(3,), (4,)])
    assert list_scratch_files(spark) - files_before == {
        Path(urlsplit(f).path) for f in result_df.inputFiles()
    }
    assert spark.conf.getAll == conf_before


def test_lookup_is_broadcast_only_within_size_limit(
    spark, plain_shuffles, monkeypatch, capsys
):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(100).selectExpr("id AS key", "-id AS value")
    for max_bytes, is_broadcast in ((10_000, True), (1_000, False)):
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", max_bytes)
        joined_df = skew.Lookup(lookup_df).join(skewed_df, ["key"], "left")
        joined_df.explain()
        assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
        assert largest_partition_share(joined_df) < 0.2
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))


def test_sequential_ids_are_contiguous_across_partitions(spark):
    df = spark.range(1000, numPartitions=7).filter(
        "id % 3 = 0 AND id NOT BETWEEN 200 AND 600"
    )
    expected = [
        (row.id, number) for number, row in enumerate(df.collect(), start=2**40)
    ]
    assert_same_rows(with_sequential_ids(df, "number", first=2**40), expected)
