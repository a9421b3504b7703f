"""Cluster orders into segments with similar fruits."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanbook.operators.skew import find_hot_keys, salted_join
from spanbook.plans.orders.catalog import read_catalog
from spanbook.plans.orders.intake import get_distinct_orders, fruit_set
from spanbook.sources.landed import read_table
from spanbook.sources.scratch import materialise

NUM_SEGMENTS = 6


def segment_orders(
    orders: DataFrame, n_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Cluster orders by fruit with k-means, adding each one's squared distance to its centroid."""
    orders = materialise(orders.select("run_id", fruit_set().alias("basket")))
    baskets = materialise(orders.groupBy("basket").count())
    clustered = _with_distance(materialise(_cluster_baskets(baskets, n_segments, seed)))
    hot_keys = find_hot_keys(orders, ["basket"])
    return salted_join(orders, clustered, ["basket"], "inner", hot_keys).select(
        "run_id", F.size("basket").alias("n_fruits"), "segment", "squared_distance"
    )


def _cluster_baskets(baskets: DataFrame, n_segments: int, seed: int) -> DataFrame:
    if baskets.isEmpty():
        return baskets.withColumn("segment", F.lit(0))
    encoder = CountVectorizer(inputCol="basket", outputCol="features").fit(baskets)
    vectors = encoder.transform(baskets)
    kmeans = KMeans(k=n_segments, weightCol="count", predictionCol="segment", seed=seed)
    return kmeans.fit(vectors).transform(vectors).drop("features")


def _with_distance(baskets: DataFrame) -> DataFrame:
    """Compute each basket's squared distance to the exact centroid of its segment's orders.

    For a binary vector x and centroid m, this is |m|^2 plus the sum of 1 - 2m_i where x_i = 1.
    """
    basket_items = baskets.withColumn("fruit", F.explode("basket"))
    segment_sizes = baskets.groupBy("segment").agg(F.sum("count").alias("size"))
    centroids = (
        basket_items.groupBy("segment", "fruit")
        .agg(F.sum("count").alias("holding"))
        .join(segment_sizes, "segment")
        .withColumn("mean", F.col("holding") / F.col("size"))
        .withColumn(
            "norm", F.sum(F.col("mean") ** 2).over(Window.partitionBy("segment"))
        )
    )
    squared_distance = F.greatest(
        F.max("norm") + F.sum(1 - 2 * F.col("mean")), F.lit(0.0)
    )
    return (
        basket_items.join(centroids, ["segment", "fruit"])
        .groupBy("basket", "segment")
        .agg(squared_distance.alias("squared_distance"))
    )


def taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the new orders into six taste segments."""
    runs = read_table(spark, data_dir, "form_runs")
    return segment_orders(get_distinct_orders(runs, read_catalog(spark, data_dir)))
