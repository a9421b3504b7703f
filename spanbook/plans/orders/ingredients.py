"""Tokenise space-delimited ingredient text into fruit names, which may also contain spaces."""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanbook.functions.text import collapse_whitespace
from spanbook.operators.skew import find_hot_keys, salted_join
from spanbook.plans.orders.catalog import Catalog, read_catalog
from spanbook.plans.orders.intake import new_orders
from spanbook.sources.landed import read_table, read_tables

# The regex tries each name in turn at every word, so a join is faster above this many names.
MAX_PATTERN_NAMES = 500


def with_ingredient_tokens(orders: DataFrame, catalog: Catalog) -> DataFrame:
    """Tokenise left to right into ``pieces``, taking the longest catalog match or else one word."""
    orders = orders.withColumn("_text", collapse_whitespace("ingredients"))
    phrases = catalog.phrases().filter(F.col("fruit_name").contains(" "))
    if catalog.is_small and len(names := phrases.collect()) <= MAX_PATTERN_NAMES:
        return _split_by_pattern(orders, [name for (name,) in names]).drop("_text")
    return _split_by_join(orders, phrases).drop("_text")


def _split_by_pattern(orders: DataFrame, names: list[str]) -> DataFrame:
    """Tokenise with a single regex that tries the longest names first, avoiding a shuffle."""
    name_patterns = [
        f"{re.escape(name)}(?![^ ])" for name in sorted(names, key=len, reverse=True)
    ]
    pattern = "|".join([*name_patterns, "[^ ]+"])
    return orders.withColumn("pieces", F.regexp_extract_all("_text", F.lit(pattern), 0))


def _split_by_join(orders: DataFrame, phrases: DataFrame) -> DataFrame:
    """Join each distinct text's n-grams to the catalog, then greedily take the longest matches."""
    names = phrases.select(F.split("fruit_name", " ").alias("name"))
    max_words = names.agg(F.max(F.size("name"))).first()[0] or 1
    ngrams = (
        orders.select("_text")
        .distinct()
        .withColumn("words", F.regexp_extract_all("_text", F.lit("[^ ]+"), 0))
        .select("*", F.posexplode("words").alias("place", "word"))
        .withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(max_words))))
        .select(
            "_text",
            "place",
            F.slice("words", F.col("place") + 1, F.col("n")).alias("name"),
        )
    )
    longest_matches = (
        ngrams.filter(F.size("name") > 1)
        .join(names, "name", "left_semi")
        .unionByName(ngrams.filter(F.size("name") == 1))
        .groupBy("_text", "place")
        .agg(F.max_by("name", F.size("name")).alias("name"))
    )

    def consume_token(acc: Column, candidate: Column) -> Column:
        next_state = F.struct(
            (candidate["place"] + F.size(candidate["name"])).alias("place"),
            F.array_append(acc["pieces"], F.array_join(candidate["name"], " ")).alias(
                "pieces"
            ),
        )
        return F.when(candidate["place"] == acc["place"], next_state).otherwise(acc)

    initial_state = F.struct(
        F.lit(0).alias("place"), F.array().cast("array<string>").alias("pieces")
    )
    sorted_matches = F.sort_array(F.collect_list(F.struct("place", "name")))
    tokens = F.aggregate(sorted_matches, initial_state, consume_token)["pieces"]
    tokens_by_text = longest_matches.groupBy("_text").agg(tokens.alias("pieces"))
    return salted_join(
        orders, tokens_by_text, ["_text"], "left", find_hot_keys(orders, ["_text"])
    )


def split_ingredients(orders: DataFrame, catalog: Catalog) -> DataFrame:
    """Explode each order into one row per token, flagging the tokens found in the catalog."""
    known_fruits = catalog.phrases().withColumn("is_known", F.lit(True))
    return (
        with_ingredient_tokens(orders, catalog)
        .select("order_id", F.posexplode_outer("pieces").alias("place", "fruit_name"))
        .dropna(subset="place")
        .join(known_fruits, "fruit_name", "left")
        .select(
            "order_id", (F.col("place") + 1).alias("piece_no"), "fruit_name", "is_known"
        )
        .fillna(False, "is_known")
    )


def compute_daily_demand(orders: DataFrame, catalog: Catalog) -> DataFrame:
    """Count orders per ``on_date`` and known ``fruit_name``; a null name marks the daily total."""
    dated_orders = orders.select(
        F.col("ordered_at").cast("date").alias("on_date"), "ingredients"
    )
    fruits_and_null = F.array_union(
        F.coalesce("pieces", F.array()), F.array(F.lit(None))
    )
    known_fruits = catalog.phrases().withColumn("is_known", F.lit(True))
    return (
        with_ingredient_tokens(dated_orders.dropna(subset="on_date"), catalog)
        .select("on_date", F.explode(fruits_and_null).alias("fruit_name"))
        .join(known_fruits, "fruit_name", "left")
        .filter(F.col("is_known") | F.isnull("fruit_name"))
        .groupBy("on_date", "fruit_name")
        .agg(F.count("*").alias("n_orders"))
    )


def compute_weekly_demand(orders: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute each fruit's order count, share and week-over-week change; weeks start on Monday."""
    n_orders = F.col("n_orders")
    week_start = F.date_sub("on_date", F.weekday("on_date"))
    week_window = Window.partitionBy("week_start")
    total_orders = F.max(F.when(F.isnull("fruit_name"), n_orders)).over(week_window)
    fruit_window = Window.partitionBy("fruit_name").orderBy(F.unix_date("week_start"))
    previous_week_orders = F.coalesce(
        F.sum(n_orders).over(fruit_window.rangeBetween(-7, -7)), F.lit(0)
    )
    return (
        compute_daily_demand(orders, catalog)
        .groupBy(week_start.alias("week_start"), "fruit_name")
        .agg(F.sum(n_orders).alias("n_orders"))
        .withColumn("order_share", n_orders / total_orders)
        .dropna(subset="fruit_name")
        .withColumn("change_from_last_week", n_orders - previous_week_orders)
    )


def order_ingredients_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ingredient of each stored order."""
    orders = read_table(spark, data_dir, "drink_orders")
    return split_ingredients(orders, read_catalog(spark, data_dir))


def fruit_demand_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly demand for each fruit across stored and newly submitted orders."""
    stored_orders, runs = read_tables(spark, data_dir, "drink_orders", "form_runs")
    catalog = read_catalog(spark, data_dir)
    orders = stored_orders.unionByName(
        new_orders(runs, catalog), allowMissingColumns=True
    )
    return compute_weekly_demand(orders, catalog)
