"""Tests for atomic multi-table commits and the shared scratch directory."""

import os
from functools import partial
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spanbook.runtime import run_concurrently
from spanbook.sources import store as store_module
from spanbook.sources.scratch import materialise, scratch_scope, shared_folder
from spanbook.sources.store import (
    Append,
    ConcurrentWriteError,
    Replace,
    TableStore,
    Upsert,
)
from tests.support import assert_same_rows, create_df, session_settings, collect_tuples

PAIR_SCHEMA = "key string, n int"


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "the [store]"))


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, pairs, PAIR_SCHEMA)


def test_commit_updates_multiple_tables_and_retains_old_versions(spark, store, rows):
    store.commit(
        {"a": Replace(rows(("x", 1))), "b": Append(rows(("y", 1)))}, {"note": 1}
    )
    store.commit(
        {"a": Replace(rows(("x", 2)), rows(("z", 2))), "b": Append(rows(("y", 2)))}
    )

    reopened = TableStore(spark, store.root)
    assert (reopened.version, reopened.notes) == (2, {"note": 1})
    assert_same_rows(reopened.read("a"), [("x", 2), ("z", 2)])
    assert_same_rows(reopened.read("b"), [("y", 1), ("y", 2)])
    assert collect_tuples(TableStore(spark, store.root, version=1).read("a")) == [
        ("x", 1)
    ]


def test_store_is_readable_after_move(spark, store, rows, tmp_path):
    store.commit({"a": Replace(rows(("x", 1)))})
    os.rename(store.root, tmp_path / "moved")
    assert collect_tuples(TableStore(spark, str(tmp_path / "moved")).read("a")) == [
        ("x", 1)
    ]


def test_commit_is_atomic_on_write_failure(spark, store, rows):
    store.commit({"a": Replace(rows(("x", 1)))})
    failing_df = spark.range(1).select(F.col("id") + F.raise_error("made up"))
    with pytest.raises(PySparkException, match="made up"):
        store.commit({"a": Replace(rows(("x", 2))), "b": Append(failing_df)})
    reopened = TableStore(spark, store.root)
    assert collect_tuples(reopened.read("a")) == [("x", 1)]
    assert "b" not in reopened


def test_concurrent_commit_is_rejected(spark, store, rows):
    concurrent_store = TableStore(spark, store.root)
    store.commit({"a": Replace(rows(("first", 1)))})
    with pytest.raises(ConcurrentWriteError):
        concurrent_store.commit({"a": Replace(rows(("second", 2)))})
    assert collect_tuples(TableStore(spark, store.root).read("a")) == [("first", 1)]


def test_upsert_replaces_all_rows_per_key_and_compacts_only_deltas(
    store, rows, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_UPSERT_PARTS", 2)
    store.commit({"a": Upsert(rows(("x", 1), ("x", 2), ("y", 1), (None, 1)), ["key"])})
    store.commit({"a": Upsert(rows(("x", 3), (None, 3)), ["key"])})
    assert_same_rows(store.read("a"), [("x", 3), ("y", 1), (None, 3)])

    base_files = store.parts("a")[0].inputFiles()
    store.commit({"a": Upsert(rows(("y", 4), ("y", 5)), ["key"])})
    base_df, _ = store.parts("a")
    assert base_df.inputFiles() == base_files
    assert_same_rows(store.read("a"), [("x", 3), ("y", 4), ("y", 5), (None, 3)])


def test_compaction_preserves_rows(store, rows):
    for n in range(3):
        store.commit({"a": Append(rows(("x", n)))})
    store.compact("a")
    assert len(store.read("a").inputFiles()) == 1
    assert_same_rows(store.read("a"), [("x", n) for n in range(3)])


def test_materialise_writes_to_checkpoint_directory(spark, rows, tmp_path):
    settings = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with session_settings(spark, settings):
        materialised_df = materialise(rows(("x", 1)))
    assert all(str(tmp_path) in file for file in materialised_df.inputFiles())
    assert collect_tuples(materialised_df) == [("x", 1)]


def test_scratch_scope_cleans_up_only_its_own_files(spark, rows):
    def exists_on_disk(df):
        return all(os.path.exists(urlsplit(file).path) for file in df.inputFiles())

    materialise_sample = partial(materialise, rows(("x", 1)))
    unscoped_df = materialise_sample()
    with scratch_scope(spark):
        scoped_dfs = run_concurrently(spark, materialise_sample, materialise_sample)
        assert all(map(exists_on_disk, scoped_dfs))
    assert not any(map(exists_on_disk, scoped_dfs))
    assert exists_on_disk(unscoped_df)
    assert exists_on_disk(materialise_sample())


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
