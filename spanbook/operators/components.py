"""Connected components by hooking and pointer jumping (Liu and Tarjan, SOSA 2019)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanbook.operators.skew import Lookup
from spanbook.sources.scratch import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with its component's minimum as ``leader``.

    Nodes may be of any orderable type. Self-loops and edges with a null endpoint are ignored.

    Every edge points from a child to a smaller parent. In each iteration, a child's edge to its
    smallest parent is redirected to that parent's smallest parent, and its other edges are rewired
    to connect the smallest parents of both endpoints. The edge count never grows and a chain's
    depth halves per iteration, until every component is a star rooted at its smallest node.
    """
    edges = materialise(_orient_edges(edges, F.col("a"), F.col("b")))
    while not (
        non_star_nodes := Lookup(materialise(_find_non_star_nodes(edges)))
    ).is_empty:
        joined = non_star_nodes.renamed(node="child", lowest="of_child").join(
            edges, ["child"], "left"
        )
        joined = non_star_nodes.renamed(node="parent", lowest="of_parent").join(
            joined, ["parent"], "left", keys_from=edges
        )
        keep_child = F.col("of_child").isNull() | (F.col("of_child") == F.col("parent"))
        new_src = F.when(keep_child, F.col("child")).otherwise(F.col("of_child"))
        edges = materialise(
            _orient_edges(joined, new_src, F.coalesce("of_parent", "parent"))
        )
    roots = edges.select(F.col("parent").alias("child"), "parent").distinct()
    return edges.unionByName(roots).toDF("node", "leader")


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("child"), F.least(src, dst).alias("parent")
    return edges.filter(src != dst).select(*endpoints).distinct()


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return non-root nodes of degree > 1 with their smallest parent. A star has no such nodes."""
    return (
        edges.withColumn("node", F.explode(F.array("child", "parent")))
        .groupBy("node")
        .agg(F.min("parent").alias("lowest"), F.count("*").alias("n_links"))
        .filter((F.col("lowest") < F.col("node")) & (F.col("n_links") > 1))
        .drop("n_links")
    )
