"""Suggest fruits for a partially completed form, based on co-occurrence in past orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanbook.operators.skew import find_hot_keys, salted_join
from spanbook.plans.orders.catalog import Catalog, read_catalog
from spanbook.plans.orders.intake import MAX_FRUITS, get_distinct_orders, fruit_set
from spanbook.sources.landed import read_table
from spanbook.sources.scratch import materialise

TRAINING_CUTOFF = date(2025, 11, 1)
SUGGESTION_COLUMNS = ["suggestion_1", "suggestion_2", "suggestion_3"]
# Pseudo-count added to each antecedent fruit's order count, to down-weight rare antecedents.
_SMOOTHING_ORDERS = 10


def suggest_fruits(
    orders: DataFrame, catalog: Catalog, training_cutoff: date
) -> DataFrame:
    """Rank the top three candidates for the held-out last fruit of orders from the cutoff onwards.

    Candidates are scored by their co-occurrence with each selected fruit in earlier orders.
    """
    orders = materialise(orders)
    is_train = F.col("ran_at").cast("date") < training_cutoff
    baskets = orders.filter(is_train).groupBy(fruit_set().alias("basket")).count()
    chosen = F.slice("selections", 1, F.size("selections") - 1)
    forms = orders.filter(~is_train & (F.size("selections") > 1)).select(
        "run_id",
        F.element_at("selections", -1).alias("last_fruit"),
        F.sort_array(F.array_distinct(chosen)).alias("chosen"),
    )
    top_fruits = _select_top_fruits(
        forms.select("chosen").distinct(), _compute_affinities(baskets, catalog)
    )
    suggestions = salted_join(
        forms, top_fruits, ["chosen"], "left", find_hot_keys(forms, ["chosen"])
    )
    return suggestions.select("run_id", "last_fruit", *SUGGESTION_COLUMNS)


def _compute_affinities(baskets: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute the smoothed probability of ``fruit_name`` given the antecedent fruit ``cue``.

    Rows with a null ``cue`` are a popularity fallback: enough fruits to fill any suggestion list,
    with affinities too small to outrank an observed co-occurrence.
    """
    basket_items = baskets.withColumn("fruit_name", F.explode("basket"))
    antecedent_count = F.max("n").over(Window.partitionBy("cue"))
    # A basket has at most five fruits, so the second explode has a bounded fan-out.
    cooccurrences = (
        basket_items.withColumn("cue", F.explode("basket"))
        .groupBy("cue", "fruit_name")
        .agg(F.sum("count").alias("n"))
        .withColumn("affinity", F.col("n") / (antecedent_count + _SMOOTHING_ORDERS))
    )
    popular_fruits = (
        catalog.options.select("fruit_name", F.lit(0).alias("count"))
        .unionByName(basket_items.drop("basket"))
        .groupBy("fruit_name")
        .agg(F.sum("count").alias("n"))
        .orderBy(F.desc("n"), "fruit_name")
        .limit(len(SUGGESTION_COLUMNS) + MAX_FRUITS - 1)
        .withColumn("affinity", F.log1p("n") * 1e-9)
    )
    return cooccurrences.unionByName(popular_fruits, allowMissingColumns=True)


def _select_top_fruits(selections: DataFrame, affinities: DataFrame) -> DataFrame:
    """Return the unselected fruits with the highest total affinity for each ``chosen`` set."""
    antecedents = F.explode(F.array_append("chosen", F.lit(None).cast("string")))
    rank_window = Window.partitionBy("chosen").orderBy(F.desc("score"), "fruit_name")
    pivot_columns = [
        F.max(F.when(F.col("rank") == rank, F.col("fruit_name"))).alias(name)
        for rank, name in enumerate(SUGGESTION_COLUMNS, start=1)
    ]
    return (
        selections.withColumn("form_cue", antecedents)
        .join(affinities, F.col("cue").eqNullSafe(F.col("form_cue")))
        .filter(~F.array_contains("chosen", F.col("fruit_name")))
        .groupBy("chosen", "fruit_name")
        .agg(F.sum("affinity").alias("score"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= len(SUGGESTION_COLUMNS))
        .groupBy("chosen")
        .agg(*pivot_columns)
    )


def next_fruit_suggestions(
    spark: SparkSession, data_dir: str, training_cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return three suggestions per partially completed form, with the fruit actually chosen."""
    catalog = read_catalog(spark, data_dir)
    orders = get_distinct_orders(read_table(spark, data_dir, "form_runs"), catalog)
    return suggest_fruits(orders, catalog, training_cutoff)
