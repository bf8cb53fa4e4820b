"""Groups of rows that links join, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gruppetto.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node that ``links (a, b)`` joins to another;
    ``component`` is the smallest node of its group.

    Every round hangs each node's larger neighbours on the node's smallest
    neighbour, then does the same with its smaller ones, until only stars around
    the smallest nodes are left.  Rounds grow with the logarithm of the longest
    chain.  A node with very many links is only ever joined with one row, so
    adaptive execution can split it.  Links that are null or join a node to
    itself are left out; no links give no rows.
    """
    edges = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = tuple(found)
        edges = materialize(_smaller_to_least(_larger_to_least(edges)))


def _larger_to_least(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select(
        "a", F.least("a", "least").alias("least"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _smaller_to_least(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b <> least").select("b", "least")
    return moved.union(least).toDF("a", "b").distinct()
