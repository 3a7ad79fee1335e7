"""Follower-graph jobs: adjacency lists, sinks, two PageRank variants and
follower aggregates over the raw edge lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.session import table


def _edges(spark, root):
    return graph.parse_edges(table(spark, root, "follows"))


def follow_adjacency(spark: SparkSession, root: str) -> DataFrame:
    return graph.adjacency(_edges(spark, root))


def sink_vertices(spark: SparkSession, root: str) -> DataFrame:
    return graph.with_sinks(_edges(spark, root))


def pagerank_classic(spark: SparkSession, root: str, iters: int = 10, damping: float = 0.85) -> DataFrame:
    return graph.pagerank(_edges(spark, root), iters, damping)


def pagerank_normalized(spark: SparkSession, root: str, iters: int = 20, damping: float = 0.9) -> DataFrame:
    return graph.pagerank_normalized(_edges(spark, root), iters, damping)


def older_followers(spark: SparkSession, root: str) -> DataFrame:
    """Per member: followers with a larger id-attribute, their count and mean attribute."""
    edges = graph.numeric_edges(table(spark, root, "follows"))
    return graph.aggregate_neighbors(edges, F.col("src"), F.col("dst"), lambda a, b: a > b).select(
        F.col("id").cast("long"), F.col("n").cast("long"), "mean_attr")
