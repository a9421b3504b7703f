"""Validate submitted forms, producing orders and rejects with reason codes.

The log may deliver a run more than once. Redelivered rows are identical and are deduplicated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanbook.plans.orders.catalog import Catalog, read_catalog
from spanbook.sources.landed import read_table

MAX_FRUITS = 5


def filter_accepted_runs(runs: DataFrame, catalog: Catalog) -> DataFrame:
    """Return submitted runs with one to five selections, all in the catalog, keeping duplicates.

    Uses one semi join per array position instead of exploding and regrouping the array. This
    needs neither a shuffle nor state, so it also works on streaming DataFrames.
    """
    n_selected = F.size("selections")
    accepted = runs.filter(F.col("submitted") & n_selected.between(1, MAX_FRUITS))
    fruit_names = catalog.names()
    for position in range(1, MAX_FRUITS + 1):
        selection = F.try_element_at(
            "selections", F.when(n_selected >= position, position).otherwise(1)
        )
        accepted = accepted.join(
            fruit_names, selection == F.col("fruit_name"), "left_semi"
        )
    return accepted


def get_distinct_orders(runs: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the deduplicated ``run_id``, ``ran_at`` and ``selections`` of accepted runs."""
    return (
        filter_accepted_runs(runs, catalog)
        .select("run_id", "ran_at", "selections")
        .distinct()
    )


def fruit_set() -> Column:
    """Return a run's sorted, distinct selections, so runs with the same fruits compare equal."""
    return F.sort_array(F.array_distinct("selections"))


def new_orders(runs: DataFrame, catalog: Catalog) -> DataFrame:
    """Build one order per accepted run. Each selection in ``ingredients`` has a trailing space."""
    return (
        filter_accepted_runs(runs, catalog)
        .select(
            "run_id",
            F.col("ran_at").alias("ordered_at"),
            F.concat(F.array_join("selections", " "), F.lit(" ")).alias("ingredients"),
            "name_on_order",
        )
        .distinct()
    )


def find_rejected_runs(runs: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each rejected submission with its reason: EMPTY, TOO_MANY or UNKNOWN_FRUIT."""
    n_selected = F.col("n_selected")
    is_unknown = F.col("fruit_name").isNull()
    reason = (
        F.when(n_selected == 0, "EMPTY")
        .when(n_selected > MAX_FRUITS, "TOO_MANY")
        .otherwise("UNKNOWN_FRUIT")
    )
    return (
        runs.filter("submitted")
        .select(
            "run_id",
            "name_on_order",
            F.coalesce(F.array_size("selections"), F.lit(0)).alias("n_selected"),
            F.posexplode_outer("selections").alias("place", "entry"),
        )
        .join(catalog.names(), F.col("entry") == F.col("fruit_name"), "left")
        .filter(is_unknown | (n_selected > MAX_FRUITS))
        .groupBy("run_id", "name_on_order", "n_selected", reason.alias("reason"))
        .agg(F.min(F.when(is_unknown, F.col("place") + 1)).alias("first_unknown_pick"))
    )


def form_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submitted forms with no selections, too many, or a fruit not in the catalog."""
    return find_rejected_runs(
        read_table(spark, data_dir, "form_runs"), read_catalog(spark, data_dir)
    )
