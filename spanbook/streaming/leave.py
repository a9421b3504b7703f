"""Streaming queries over incoming leave template rows.

Sheets can arrive weeks late and must still be processed, so these streams have no watermark.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanbook.functions.periods import is_valid_period, length_in_days
from spanbook.operators.claimed_days import count_newly_covered_days
from spanbook.plans.leave.identity import owners
from spanbook.plans.leave.template import (
    ARRIVAL_ORDER,
    get_latest_periods,
    normalise,
    select_valid_rows,
)
from spanbook.schemas import VALUE_COLUMNS, TEMPLATE_PERIOD_KEY
from spanbook.sources.files import FileSystem, escape_glob
from spanbook.sources.landed import read_table, stream_table
from spanbook.sources.scratch import materialise, work_folder
from spanbook.sources.store import Append, Change, Replace, TableStore, Upsert
from spanbook.streaming.runner import LAST_BATCH, start_idempotent_query

QUALITY_TABLE = "upload_quality"
LATEST_PERIODS_TABLE = "latest_periods"
OVERLAP_ALERTS_TABLE = "overlap_alerts"
_SEEN_PERIODS_TABLE = "seen_periods"
# The history is partitioned by a hash of the email, so a small batch can prune most of its files.
_HISTORY_BUCKETS = 16


def track_upload_quality(
    template: DataFrame,
    employees: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain daily counts of rows with invalid periods, missing emails and unknown emails."""
    email = F.col("person_email")
    known_emails = owners(employees).groupBy(email).agg(F.lit(True).alias("is_known"))
    is_unknown = email.isNotNull() & F.isnull("is_known")
    metrics = {
        "n_rows": F.col("n"),
        "n_bad_period": F.col("n_bad"),
        "n_no_email": F.when(email.isNull(), F.col("n")).otherwise(0),
        "n_unknown_email": F.when(is_unknown, F.col("n")).otherwise(0),
    }

    def build_changes(batch: DataFrame) -> dict[str, Change]:
        # Pre-aggregate to one row per email and day to avoid skewed keys in the join.
        counts = (
            normalise(batch, keep=["uploaded_at"])
            .groupBy(F.col("uploaded_at").cast("date").alias("upload_date"), email)
            .agg(F.count("*").alias("n"), F.count_if(~is_valid_period()).alias("n_bad"))
            .join(known_emails, "person_email", "left")
            .select(
                "upload_date", *[count.alias(name) for name, count in metrics.items()]
            )
        )
        if QUALITY_TABLE in store:
            counts = counts.unionByName(store.read(QUALITY_TABLE))
        totals = counts.groupBy("upload_date").agg(
            *[F.sum(name).alias(name) for name in metrics]
        )
        return {QUALITY_TABLE: Replace(totals)}

    return start_idempotent_query(template, store, build_changes, every)


def track_latest_periods(
    template: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest values for each period; a late sheet never overwrites a newer one."""
    periods = get_latest_periods(select_valid_rows(template, keep=ARRIVAL_ORDER))
    latest = periods.select(
        *TEMPLATE_PERIOD_KEY, "row_id", "uploaded_at", *VALUE_COLUMNS, "n_rows"
    )
    return start_idempotent_query(
        latest,
        store,
        lambda batch: {LATEST_PERIODS_TABLE: Upsert(batch, TEMPLATE_PERIOD_KEY)},
        every,
    )


def alert_on_overlaps(
    template: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append an alert for each new period that overlaps an earlier one for the same person.

    Rows must arrive in ``row_id`` order across batches. Period history is stored as Parquet next to
    the alerts, because per-person state would grow too large for a placeholder email.
    """
    history_path = posixpath.join(store.root, _SEEN_PERIODS_TABLE)

    def build_changes(batch: DataFrame) -> dict[str, Change]:
        batch_id = store.notes.get(LAST_BATCH, -1) + 1
        valid_rows = select_valid_rows(batch, keep=["row_id"])
        incoming = valid_rows.groupBy(TEMPLATE_PERIOD_KEY).agg(
            F.min("row_id").alias("row_id")
        )
        incoming = incoming.withColumn(
            "bucket", F.pmod(F.xxhash64("person_email"), _HISTORY_BUCKETS)
        )
        periods = _get_new_periods_with_uncovered_days(
            incoming, _read_previous_periods(batch_id, incoming, history_path, store)
        )
        new_history = periods.withColumn("batch_id", F.lit(batch_id).cast("long"))
        new_history.hint("rebalance", "bucket").write.parquet(
            history_path, "append", partitionBy="bucket"
        )
        overlap_days = (length_in_days() - F.col("fresh_days")).alias("days_claimed")
        alerts = periods.select("row_id", *TEMPLATE_PERIOD_KEY, overlap_days).filter(
            F.col("days_claimed") > 0
        )
        return {OVERLAP_ALERTS_TABLE: Append(alerts)}

    return start_idempotent_query(template, store, build_changes, every)


def _get_new_periods_with_uncovered_days(
    periods: DataFrame, history: DataFrame | None
) -> DataFrame:
    """Return the new periods, each with its count of days not covered by an earlier period."""
    new_periods = all_periods = materialise(periods)
    if history is not None:
        relevant_history = materialise(_get_relevant_history(new_periods, history))
        new_periods = materialise(
            new_periods.join(relevant_history, TEMPLATE_PERIOD_KEY, "left_anti")
        )
        all_periods = new_periods.unionByName(
            relevant_history.select(new_periods.columns)
        )
    new_day_counts = count_newly_covered_days(all_periods, "person_email", "row_id")
    return materialise(
        new_periods.join(new_day_counts, "row_id", "left").fillna(0, "fresh_days")
    )


def _get_relevant_history(periods: DataFrame, history: DataFrame) -> DataFrame:
    """Return, in one scan, history rows that match ``periods`` or added days for the same people.

    The periods that added a new day span all covered days, and number at most one per day.
    """
    buckets = [str(row.bucket) for row in periods.select("bucket").distinct().collect()]
    incoming_keys = periods.select(
        *TEMPLATE_PERIOD_KEY, F.lit(True).alias("sent_again")
    )
    return (
        history.filter(f"bucket IN ({', '.join(buckets or ['NULL'])})")
        .join(periods.select("person_email").distinct(), "person_email", "left_semi")
        .join(incoming_keys, TEMPLATE_PERIOD_KEY, "left")
        .filter(F.col("sent_again") | (F.col("fresh_days") > 0))
        .distinct()
    )


def _read_previous_periods(
    batch_id: int, incoming: DataFrame, history_path: str, store: TableStore
) -> DataFrame | None:
    """Read the periods from earlier batches, if any. Retried batches may leave duplicate rows."""
    history = None
    if FileSystem(store.spark, history_path).exists(history_path):
        extra_columns = dict.fromkeys(["fresh_days", "batch_id"], F.lit(0).cast("long"))
        reader = store.spark.read.schema(incoming.withColumns(extra_columns).schema)
        history = reader.parquet(escape_glob(history_path)).filter(
            F.col("batch_id") < batch_id
        )
        history = history.drop("batch_id")
    if _SEEN_PERIODS_TABLE in store:
        # Legacy stores keep early history in a table whose bucket count is a multiple of this one.
        legacy = store.read(_SEEN_PERIODS_TABLE).withColumn(
            "bucket", F.col("bucket") % _HISTORY_BUCKETS
        )
        history = legacy if history is None else history.unionByName(legacy)
    return history


def stream_upload_quality(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process the template stream and return the daily data quality counts."""
    store = TableStore(spark, target or work_folder(spark, QUALITY_TABLE))
    template = stream_table(spark, data_dir, "leave_template_rows", files_per_batch)
    employees = read_table(spark, data_dir, "employees")
    track_upload_quality(template, employees, store, every).awaitTermination()
    return store.read(QUALITY_TABLE)


def stream_period_latest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process the template stream and return the latest values for each period."""
    store = TableStore(spark, target or work_folder(spark, LATEST_PERIODS_TABLE))
    template = stream_table(spark, data_dir, "leave_template_rows", files_per_batch)
    track_latest_periods(template, store, every).awaitTermination()
    return store.read(LATEST_PERIODS_TABLE)


def stream_overlap_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process the template stream and return all alerts for overlapping periods."""
    store = TableStore(spark, target or work_folder(spark, OVERLAP_ALERTS_TABLE))
    template = stream_table(spark, data_dir, "leave_template_rows", files_per_batch)
    alert_on_overlaps(template, store, every).awaitTermination()
    return store.read(OVERLAP_ALERTS_TABLE)
