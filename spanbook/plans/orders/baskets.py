"""Market basket analysis of the fruits in each order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanbook.functions.periods import truncate_to_month
from spanbook.plans.orders.catalog import read_catalog
from spanbook.plans.orders.intake import get_distinct_orders, fruit_set
from spanbook.sources.landed import read_table
from spanbook.sources.scratch import materialise

TOP_RECIPES = 10
# Minimum support: an itemset is frequent if it appears in at least 1 in N orders.
FREQUENT_ONE_IN = 500


def rank_recipes(orders: DataFrame, top_n: int = TOP_RECIPES) -> DataFrame:
    """Return each month's ``top_n`` combinations of two or more fruits, ignoring selection order."""
    rank_window = Window.partitionBy("order_month").orderBy(
        F.desc("n_orders"), "recipe"
    )
    recipe = F.array_join(fruit_set(), "|")
    return (
        orders.filter(F.size(fruit_set()) > 1)
        .groupBy(
            truncate_to_month("ran_at").alias("order_month"), recipe.alias("recipe")
        )
        .agg(F.count("*").alias("n_orders"))
        .select(
            "order_month",
            F.row_number().over(rank_window).alias("rank_no"),
            "recipe",
            "n_orders",
        )
        .filter(F.col("rank_no") <= top_n)
    )


def find_frequent_itemsets(
    orders: DataFrame, one_in: int = FREQUENT_ONE_IN
) -> DataFrame:
    """Return support and lift for itemsets in two or more orders with support >= ``1 / one_in``.

    An order has at most five fruits, or 32 subsets, so enumerating them gives exact counts in one
    pass. Identical baskets are pre-aggregated. The empty subset gives the total order count.
    """
    bitmasks = F.sequence(F.lit(0), F.pow(2, F.size("basket")).cast("int") - 1)
    subset = F.filter("basket", lambda _, index: F.bit_get("mask", index) == 1)
    itemset_counts = materialise(
        orders.groupBy(fruit_set().alias("basket"))
        .count()
        .withColumn("mask", F.explode(bitmasks))
        .groupBy(subset.alias("fruits"))
        .agg(F.sum("count").alias("n_orders"))
        .filter(F.col("n_orders") > 1)
    )
    frequent_itemsets = (
        itemset_counts.withColumn(
            "total", itemset_counts.agg(F.max("n_orders")).scalar()
        )
        .filter(F.col("n_orders") * one_in >= F.col("total"))
        .withColumn("support", F.col("n_orders") / F.col("total"))
        .withColumn("fruit", F.explode("fruits"))
    )
    singletons = frequent_itemsets.filter(F.size("fruits") == 1)
    return (
        frequent_itemsets.join(
            singletons.select("fruit", F.col("support").alias("alone")), "fruit"
        )
        .groupBy("fruits", "n_orders", "support")
        .agg(F.product("alone").alias("by_chance"))
        .select(
            F.array_join("fruits", "|").alias("fruit_set"),
            F.size("fruits").alias("set_size"),
            "n_orders",
            "support",
            (F.col("support") / F.col("by_chance")).alias("lift"),
        )
    )


def top_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most ordered fruit combinations for each month."""
    runs = read_table(spark, data_dir, "form_runs")
    return rank_recipes(get_distinct_orders(runs, read_catalog(spark, data_dir)))


def frequent_fruit_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent fruit itemsets with their support and lift."""
    runs = read_table(spark, data_dir, "form_runs")
    return find_frequent_itemsets(
        get_distinct_orders(runs, read_catalog(spark, data_dir))
    )
