"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

import os
import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from spanbook import streaming
from spanbook.jobs.orders import REJECTED_FORMS
from spanbook.plans.orders.intake_sql import REFUSED_FORMS
from spanbook.queries import discover_queries
from spanbook.sources.files import FileSystem
from spanbook.sources.landed import read_table, stream_table
from spanbook.sources.store import TableStore
from spanbook.streaming import leave_sql, orders_sql
from spanbook.streaming.leave import stream_overlap_alerts, stream_upload_quality
from spanbook.streaming.orders import CURRENT_NUTRITION_TABLE, track_nutrition
from spanbook.streaming.runner import LAST_BATCH
from tests.support import (
    Tables,
    assert_same_rows,
    inject_failure_at_call,
    collect_tuples,
    write_rows,
)

STREAMS = {
    "stream_upload_quality": ("leave_template_rows", leave_sql.DAILY_UPLOAD_QUALITY),
    "stream_period_latest": ("leave_template_rows", leave_sql.LATEST_PERIODS),
    "stream_overlap_alerts": ("leave_template_rows", leave_sql.OVERLAP_ALERTS),
    "order_intake_stream": ("form_runs", orders_sql.NEW_ORDERS),
    "stream_fruit_demand": ("form_runs", orders_sql.SLIDING_DEMAND),
    "stream_form_visits": ("form_runs", orders_sql.VISITS),
    "stream_nutrition_upsert": ("nutrition_responses", orders_sql.CURRENT_NUTRITION),
}


def split_into_thirds(rows):
    chunk_size = len(rows) // 3 + 1
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]


@pytest.mark.parametrize("name", discover_queries(streaming))
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, odd_tables, tmp_path, monkeypatch, name
):
    source, reference_sql = STREAMS[name]
    rows = odd_tables.rows(source)
    if name != "stream_overlap_alerts":
        random.Random(0).shuffle(rows)
    input_tables = Tables(tmp_path / "landed")
    target_dir = str(tmp_path / "target")
    for static_table in ("employees", "fruit_options"):
        write_rows(
            input_tables.path(static_table), static_table, odd_tables.rows(static_table)
        )
    run_stream = partial(
        discover_queries(streaming)[name], spark, input_tables.folder, target_dir
    )

    for index, chunk in enumerate(split_into_thirds(rows)):
        write_rows(f"{input_tables.path(source)}/{index}.parquet", source, chunk)
        if index < 2:
            inject_failure_at_call(
                monkeypatch, FileSystem, "publish_text", after=index == 1
            )
            with pytest.raises(StreamingQueryException, match="Stopped"):
                run_stream()
    result_df = run_stream()

    assert_same_rows(result_df, odd_tables.sql(reference_sql, result_df.columns))
    if name == "order_intake_stream":
        rejected_df = TableStore(spark, target_dir).read(REJECTED_FORMS)
        assert_same_rows(
            rejected_df, odd_tables.sql(REFUSED_FORMS, rejected_df.columns)
        )


def test_backlog_is_processed_in_append_only_micro_batches(
    spark, sample_tables, tmp_path
):
    source = "leave_template_rows"
    rows = sorted(sample_tables.rows("leave_template_rows"))
    input_tables = Tables(tmp_path / "landed")
    chunk_size = len(rows) // 5 + 1
    for index in range(5):
        file_path = f"{input_tables.path(source)}/{index}.parquet"
        write_rows(file_path, source, rows[index * chunk_size :][:chunk_size])
        os.utime(file_path, (index, index))
    target_dir = str(tmp_path / "target")
    alerts_df = stream_overlap_alerts(
        spark, input_tables.folder, target_dir, files_per_batch=1
    )
    assert_same_rows(alerts_df, sample_tables.sql(leave_sql.OVERLAP_ALERTS))
    store = TableStore(spark, target_dir)
    assert (store.version, "seen_periods" in store) == (5, False)
    seen_periods_df = spark.read.parquet(f"{target_dir}/seen_periods")
    files = collect_tuples(
        seen_periods_df.select("batch_id", "bucket", "_metadata.file_path").distinct()
    )
    assert {batch_id for batch_id, _, _ in files} == set(range(5))
    assert (
        len(files)
        == len(seen_periods_df.inputFiles())
        == len({file[:2] for file in files})
    )
    assert all(f"/bucket={bucket}/" in path for _, bucket, path in files)
    assert (
        seen_periods_df.count() == seen_periods_df.select("row_id").distinct().count()
    )


def test_stream_fails_when_checkpoint_is_lost(spark, sample_tables, tmp_path):
    TableStore(spark, str(tmp_path)).commit({}, {LAST_BATCH: 5})
    with pytest.raises(StreamingQueryException, match="are at batch 5"):
        stream_upload_quality(spark, sample_tables.folder, str(tmp_path))


def test_running_stream_processes_one_file_per_micro_batch(spark, odd_tables, tmp_path):
    source = "nutrition_responses"
    input_tables = Tables(tmp_path / "landed")
    store = TableStore(spark, str(tmp_path / "target"))
    os.makedirs(input_tables.path(source))
    responses_df = stream_table(spark, input_tables.folder, source, files_per_batch=1)
    query = track_nutrition(responses_df, store, every="100 milliseconds")
    try:
        for index, chunk in enumerate(split_into_thirds(odd_tables.rows(source))):
            write_rows(tmp_path / "draft", source, chunk)
            os.rename(
                tmp_path / "draft", f"{input_tables.path(source)}/{index}.parquet"
            )
        query.processAllAvailable()
        assert (
            "rocksdbGetCount"
            in query.recentProgress[-1].stateOperators[0].customMetrics
        )
    finally:
        query.stop()
    assert store.version == 3
    assert_same_rows(
        store.read(CURRENT_NUTRITION_TABLE),
        odd_tables.sql(orders_sql.CURRENT_NUTRITION),
    )
