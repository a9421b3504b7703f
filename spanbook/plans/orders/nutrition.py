"""Parse nutrition service responses and look up the nutrition facts shown to each guest."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanbook.functions.strict_json import is_single_object, parse_fields, string_value
from spanbook.operators.barrier import with_pushdown_barrier
from spanbook.operators.intervals import merge_spans
from spanbook.operators.sequences import Previous, Sequences
from spanbook.plans.orders.catalog import Catalog, read_catalog
from spanbook.plans.orders.intake import filter_accepted_runs
from spanbook.schemas import NUTRIENTS
from spanbook.sources.landed import read_table, read_tables

FACT_COLUMNS = ["family", *NUTRIENTS]
_RESPONSE_BODY_SCHEMA = f"family variant, nutrition struct<{', '.join(f'{name}: double' for name in NUTRIENTS)}>"


def is_valid_response() -> Column:
    """Return whether a parsed response contains nutrition facts."""
    return F.col("outcome") == "OK"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse responses into an ``outcome`` (HTTP_ERROR, BAD_JSON, NO_FACTS or OK) and any facts."""
    body = F.col("response_body")
    parsed = F.col("parsed")
    is_http_ok = F.col("http_status").eqNullSafe(200)
    outcome = (
        F.when(~is_http_ok, "HTTP_ERROR")
        .when(parsed.isNull(), "BAD_JSON")
        .when(parsed["nutrition"].isNull(), "NO_FACTS")
        .otherwise("OK")
    )
    payload = F.when(
        is_http_ok & is_single_object(body), parse_fields(body, _RESPONSE_BODY_SCHEMA)
    )
    return with_pushdown_barrier(
        responses.withColumn("parsed", payload), "parsed"
    ).select(
        "response_id",
        "search_on",
        "fetched_at",
        outcome.alias("outcome"),
        F.when(parsed["nutrition"].isNotNull(), string_value(parsed["family"])).alias(
            "family"
        ),
        "parsed.nutrition.*",
    )


def _build_selection_events(runs: DataFrame, catalog: Catalog) -> DataFrame:
    return (
        runs.select(
            "run_id", "ran_at", F.posexplode("selections").alias("place", "fruit_name")
        )
        .join(catalog.search_terms(), "fruit_name", "left")
        .select(
            "search_on",
            F.col("ran_at").alias("at"),
            F.lit(True).alias("is_pick"),
            F.col("run_id").alias("id"),
            (F.col("place") + 1).alias("pick_no"),
            "fruit_name",
        )
    )


def _build_response_events(responses: DataFrame, *extra_columns: Column) -> DataFrame:
    return responses.dropna(subset="search_on").select(
        "search_on",
        F.col("fetched_at").alias("at"),
        F.lit(False).alias("is_pick"),
        F.col("response_id").alias("id"),
        *extra_columns,
    )


def join_facts_as_of(
    runs: DataFrame, catalog: Catalog, responses: DataFrame
) -> DataFrame:
    """Join each selection to the latest valid response for its search term as of ``ran_at``.

    The as-of join unions responses and selections into one timeline per term, with responses first
    on ties. Each selection takes the last preceding response, so it has at most one match.
    """
    runs = runs.select("run_id", "ran_at", "selections")
    raw_events = _build_selection_events(runs, catalog).unionByName(
        _build_response_events(responses), allowMissingColumns=True
    )
    timelines = Sequences(raw_events, ["search_on"], ["at", "is_pick", "id"])

    valid_responses = parse_responses(responses).filter(is_valid_response())
    response_events = _build_response_events(
        valid_responses, F.struct("response_id", *FACT_COLUMNS).alias("facts")
    ).distinct()
    events = _build_selection_events(runs.distinct(), catalog).unionByName(
        response_events, allowMissingColumns=True
    )
    return (
        timelines.scan(events, shown=Previous(F.col("facts")))
        .filter("is_pick")
        .select(
            F.col("id").alias("run_id"), "pick_no", "fruit_name", "search_on", "shown.*"
        )
    )


def compute_order_totals(
    runs: DataFrame, catalog: Catalog, responses: DataFrame
) -> DataFrame:
    """Sum the nutrients of each new order and count its selections with no nutrition facts."""
    return (
        join_facts_as_of(filter_accepted_runs(runs, catalog), catalog, responses)
        .groupBy("run_id")
        .agg(
            F.count("*").cast("int").alias("n_picks"),
            F.count_if(F.isnull("response_id")).cast("int").alias("n_without_facts"),
            *[F.sum(name).alias(name) for name in NUTRIENTS],
        )
    )


def compute_lookup_health(catalog: Catalog, responses: DataFrame) -> DataFrame:
    """Return each catalog name's search term, option and term counts, and response statistics."""
    option_counts = catalog.options.groupBy("fruit_name").agg(
        F.count("*").alias("n_options"), F.count_distinct("search_on").alias("n_terms")
    )
    ok_at = F.when(is_valid_response(), F.col("fetched_at")).alias("ok_at")
    response_stats = (
        parse_responses(responses)
        .select("response_id", "search_on", ok_at)
        .distinct()
        .groupBy("search_on")
        .agg(
            F.count("*").alias("n_responses"),
            F.count("ok_at").alias("n_ok"),
            F.max("ok_at").alias("last_ok_at"),
        )
    )
    count_columns = ["n_options", "n_terms", "n_responses", "n_ok"]
    return (
        option_counts.join(catalog.search_terms(), "fruit_name")
        .join(response_stats, "search_on", "left")
        .fillna(0, count_columns)
        .select("fruit_name", "search_on", *count_columns, "last_ok_at")
    )


def detect_outages(responses: DataFrame) -> DataFrame:
    """Find ranges of consecutive days on which more than half of the requests failed.

    Timeouts, 429s and server errors are failures. Unknown terms are not, as the service responded.
    """
    status = F.col("http_status")
    is_failure = status.isNull() | (status == 429) | (status >= 500)
    count_columns = ["n_requests", "n_failed"]
    outage_days = (
        responses.withColumns(
            {"first_day": F.to_date("fetched_at"), "failed": is_failure}
        )
        .select("response_id", "first_day", "failed")
        .distinct()
        .groupBy("first_day")
        .agg(F.count("*").alias("n_requests"), F.count_if("failed").alias("n_failed"))
        .filter(F.col("n_failed") * 2 > F.col("n_requests"))
        .withColumn("last_day", F.col("first_day"))
    )
    return merge_spans(
        outage_days, [], ("first_day", "last_day"), F.lit(1), count_columns
    )


def nutrition_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed JSON responses into typed columns, one row per response."""
    return parse_responses(
        read_table(spark, data_dir, "nutrition_responses")
    ).distinct()


def form_nutrition_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search term and point-in-time nutrition facts shown for each selected fruit."""
    runs, responses = read_tables(spark, data_dir, "form_runs", "nutrition_responses")
    return join_facts_as_of(runs, read_catalog(spark, data_dir), responses)


def order_nutrition_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total calories, sugar, fat and protein of each new order."""
    runs, responses = read_tables(spark, data_dir, "form_runs", "nutrition_responses")
    return compute_order_totals(runs, read_catalog(spark, data_dir), responses)


def option_lookup_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which catalog names are ambiguous or get no valid nutrition service responses."""
    responses = read_table(spark, data_dir, "nutrition_responses")
    return compute_lookup_health(read_catalog(spark, data_dir), responses)


def nutrition_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nutrition service outages, which explain stale or missing facts on the form."""
    return detect_outages(read_table(spark, data_dir, "nutrition_responses"))
