"""Streaming queries over the order form log and the nutrition service responses.

A form run may arrive or be redelivered arbitrarily late, and must be counted exactly once. These
streams therefore have no watermark, and seen run IDs stay in Spark's state store.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanbook.jobs.orders import ORDERS, REJECTED_FORMS
from spanbook.operators.intervals import merge_spans
from spanbook.plans.orders.catalog import Catalog, read_catalog
from spanbook.plans.orders.intake import (
    filter_accepted_runs,
    new_orders,
    find_rejected_runs,
)
from spanbook.plans.orders.nutrition import (
    FACT_COLUMNS,
    is_valid_response,
    parse_responses,
)
from spanbook.sources.landed import stream_table
from spanbook.sources.scratch import materialise, work_folder
from spanbook.sources.store import Append, Change, TableStore, Upsert
from spanbook.streaming.deliveries import deduplicate_stream
from spanbook.streaming.runner import start_idempotent_query

DEMAND_TABLE = "fruit_demand"
VISITS_TABLE = "form_visits"
CURRENT_NUTRITION_TABLE = "current_nutrition"

LATENESS_THRESHOLD = timedelta(minutes=10)
VISIT_GAP = timedelta(minutes=30)

_VISIT_TIME_COLUMNS = ("started_at", "ended_at")
_VISIT_COUNT_COLUMNS = ["n_runs", "n_submits", "n_with_choice"]


def ingest_order_stream(
    runs: DataFrame, catalog: Catalog, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append each submitted run exactly once, as an order or as a rejected form with a reason."""

    def build_changes(batch: DataFrame) -> dict[str, Change]:
        batch = materialise(batch)
        return {
            ORDERS: Append(new_orders(batch, catalog)),
            REJECTED_FORMS: Append(find_rejected_runs(batch, catalog)),
        }

    submissions = deduplicate_stream(runs.filter("submitted"), "run_id")
    return start_idempotent_query(submissions, store, build_changes, every)


def track_fruit_demand(
    runs: DataFrame, catalog: Catalog, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain total and late order counts per fruit in one-hour windows sliding by 15 minutes."""
    is_late = F.col("received_at") - F.col("ran_at") > LATENESS_THRESHOLD
    orders = filter_accepted_runs(runs, catalog).select(
        "run_id", "ran_at", "received_at", "selections"
    )
    demand = (
        deduplicate_stream(orders, "run_id")
        .withColumn("fruit_name", F.explode(F.array_distinct("selections")))
        .groupBy(F.window("ran_at", "1 hour", "15 minutes"), "fruit_name")
        .agg(F.count("*").alias("n_orders"), F.count_if(is_late).alias("n_late"))
        .select(
            F.col("window.start").alias("window_start"),
            "fruit_name",
            "n_orders",
            "n_late",
        )
    )
    key = ["window_start", "fruit_name"]
    return start_idempotent_query(
        demand, store, lambda batch: {DEMAND_TABLE: Upsert(batch, key)}, every
    )


def track_visits(
    runs: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Group each session's runs into visits, split by inactivity gaps of more than 30 minutes.

    A late run can merge two visits, which Spark's session windows cannot emit in update mode.
    Instead, each batch merges its runs into the stored visits of the affected sessions.
    """
    outcome = (
        F.when(F.col("n_submits") > 0, "SUBMITTED")
        .when(F.col("n_with_choice") > 0, "ABANDONED")
        .otherwise("BROWSED")
    )

    def build_changes(batch: DataFrame) -> dict[str, Change]:
        partial_visits = _preaggregate_visits(batch)
        if VISITS_TABLE in store:
            partial_visits = materialise(partial_visits)
            affected_sessions = partial_visits.select("session_id").distinct()
            existing = store.read(VISITS_TABLE).join(
                affected_sessions, "session_id", "left_semi"
            )
            partial_visits = partial_visits.unionByName(existing.drop("outcome"))
        visits = merge_spans(
            partial_visits,
            ["session_id"],
            _VISIT_TIME_COLUMNS,
            F.lit(VISIT_GAP),
            _VISIT_COUNT_COLUMNS,
        )
        return {
            VISITS_TABLE: Upsert(visits.withColumn("outcome", outcome), ["session_id"])
        }

    has_choice = (F.array_size("selections") > 0).alias("has_choice")
    session_runs = runs.dropna(subset="session_id").select(
        "run_id", "session_id", "ran_at", "submitted", has_choice
    )
    return start_idempotent_query(
        deduplicate_stream(session_runs, "run_id"), store, build_changes, every
    )


def _preaggregate_visits(runs: DataFrame) -> DataFrame:
    """Pre-aggregate by gap-sized window to reduce skew; a session's runs in one share a visit."""
    tumbling_window = F.window("ran_at", f"{VISIT_GAP.total_seconds():.0f} seconds")
    return (
        runs.groupBy("session_id", tumbling_window)
        .agg(
            F.min("ran_at").alias("started_at"),
            F.max("ran_at").alias("ended_at"),
            F.count("*").alias("n_runs"),
            F.count_if("submitted").alias("n_submits"),
            F.count_if("has_choice").alias("n_with_choice"),
        )
        .drop("window")
    )


def track_nutrition(
    responses: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest valid facts per search term; failures only update ``last_failed_at``."""
    valid_facts = F.when(
        is_valid_response(), F.struct("fetched_at", "response_id", *FACT_COLUMNS)
    )
    failed_at = F.when(~is_valid_response(), F.col("fetched_at"))
    latest = (
        parse_responses(responses.dropna(subset="search_on"))
        .groupBy("search_on")
        .agg(F.max(valid_facts).alias("good"), F.max(failed_at).alias("last_failed_at"))
        .select("*", "good.*")
        .select(
            "search_on", "response_id", "fetched_at", *FACT_COLUMNS, "last_failed_at"
        )
    )
    return start_idempotent_query(
        latest,
        store,
        lambda batch: {CURRENT_NUTRITION_TABLE: Upsert(batch, ["search_on"])},
        every,
    )


def order_intake_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process the form run stream and return the accepted orders."""
    store = TableStore(spark, target or work_folder(spark, ORDERS))
    runs = stream_table(spark, data_dir, "form_runs", files_per_batch)
    ingest_order_stream(
        runs, read_catalog(spark, data_dir), store, every
    ).awaitTermination()
    return store.read(ORDERS)


def stream_fruit_demand(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process the form run stream and return demand per fruit in sliding one-hour windows."""
    store = TableStore(spark, target or work_folder(spark, DEMAND_TABLE))
    runs = stream_table(spark, data_dir, "form_runs", files_per_batch)
    track_fruit_demand(
        runs, read_catalog(spark, data_dir), store, every
    ).awaitTermination()
    return store.read(DEMAND_TABLE)


def stream_form_visits(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process the form run stream and return all visits, marked SUBMITTED, ABANDONED or BROWSED."""
    store = TableStore(spark, target or work_folder(spark, VISITS_TABLE))
    runs = stream_table(spark, data_dir, "form_runs", files_per_batch)
    track_visits(runs, store, every).awaitTermination()
    return store.read(VISITS_TABLE).drop("n_with_choice")


def stream_nutrition_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process the response stream and return the current nutrition facts per search term."""
    store = TableStore(spark, target or work_folder(spark, CURRENT_NUTRITION_TABLE))
    responses = stream_table(spark, data_dir, "nutrition_responses", files_per_batch)
    track_nutrition(responses, store, every).awaitTermination()
    return store.read(CURRENT_NUTRITION_TABLE)
