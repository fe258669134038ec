"""Distributed connected components for graphs of any size.

Follows Kiveris et al., "Connected components in MapReduce and beyond", 2014: large-star and small-star steps alternate
until every component is a star rooted at its smallest node. Each step is a per-node minimum and a join, so a
high-degree node is aggregated map-side and split by the adaptive skew join instead of being collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.frames import Materializer


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined_df = edges.join(_min_neighbours(edges, "root"), "root", "left")
    return joined_df.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    joined_df = edges.join(_min_neighbours(edges, "node"), "node")
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(
        source_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, upward)")
    node_stats = endpoints.groupBy("node").agg(
        F.max("upward").alias("upward"), F.count("*").alias("edges")
    )
    return node_stats.filter("upward = 1 AND edges > 1").count() == 0


def connected_components(
    input_edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Given edges between ``node`` and ``root``, return each node with its component's smallest node as ``root``.

    The root nodes have no rows of their own. The result is itself a valid input edge list.
    """
    oriented_edges = input_edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    edges = materialize(oriented_edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges
