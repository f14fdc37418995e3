"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hook(edges: DataFrame, all_neighbours: bool) -> DataFrame:
    """Point the neighbours of each node to the smallest node among them and itself."""
    both = edges.union(edges.select("b", "a")) if all_neighbours else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    met = both.join(least, "a")
    hooked = met.where("b > a" if all_neighbours else "true").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (hooked if all_neighbours else hooked.union(least.select("a", "least"))).where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with an edge.

    ``edges`` has two long columns. Each step points all neighbours of a node to the smallest of
    them, which halves distances; hubs are never gathered in one row. Needs ``spark.checkpoint.dir``.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while True:
        edges = _hook(_hook(edges, True), False).checkpoint()
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state
