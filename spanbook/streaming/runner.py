"""Write a stream to a table store, applying each micro-batch exactly once."""

import posixpath
import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spanbook.runtime import default_settings, is_local
from spanbook.sources.scratch import scratch_scope
from spanbook.sources.store import Change, TableStore

LAST_BATCH = "last_batch"

# Without a watermark, state grows with the data, and the default state store keeps it on the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


def start(
    stream: DataFrame,
    store: TableStore,
    on_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``on_batch`` with the new or updated rows of each micro-batch.

    With a trigger interval ``every``, such as ``"1 minute"``, the query runs until stopped;
    otherwise it ends after processing all available data. The checkpoint is saved inside the
    store, so each stream needs its own store.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            on_batch(batch, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", posixpath.join(store.root, "stream"))
        .foreachBatch(run_batch)
        .trigger(**trigger)
    )
    spark = stream.sparkSession
    with _QUERY_START_LOCK, default_settings(spark, _get_state_store_defaults(spark)):
        return writer.start()


def _get_state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default state store settings, which a query copies at startup."""
    defaults = dict(_ROCKSDB_STATE_CONFIG)
    if is_local(spark):
        # Each shuffle partition opens a state store, and the default of 200 is excessive locally.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return defaults


def start_idempotent_query(
    stream: DataFrame,
    store: TableStore,
    build_changes: Callable[[DataFrame], Mapping[str, Change]],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that atomically commits each micro-batch's changes with its batch ID.

    Spark replays the unfinished batch on restart; the stored ID shows whether it was committed.
    """

    def commit_once(batch: DataFrame, batch_id: int) -> None:
        last_batch_id = store.notes.get(LAST_BATCH, -1)
        if batch_id == last_batch_id + 1:
            store.commit(build_changes(batch), {LAST_BATCH: batch_id})
        elif batch_id == last_batch_id:
            # Already committed, but Spark's streaming state only advances if the batch is computed.
            batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the tables in {store.root} are at batch {last_batch_id}, but the saved position "
                f"offers batch {batch_id}; restore both from the same moment"
            )

    return start(stream, store, commit_once, every)
