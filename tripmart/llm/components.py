"""Connected components of a graph that Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tripmart.llm.staging import discard, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component, for all nodes with an edge; ``edges`` has numbers ``a`` and ``b``.

    Large-star and small-star steps take turns: neighbours are linked to the
    smallest node around, until every node hangs on its component's smallest.
    The number of turns grows with the logarithm of the component's size.
    """
    edges = stage(_ordered(edges), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _linked_to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = stage(_ordered(large), "edges")
        small = _linked_to_smallest(down)
        moved = small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(small.select("a", F.col("least").alias("b")))
        former, edges = edges, stage(_ordered(moved), "edges")
        discard(former, down)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _ordered(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger to the smaller node."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _linked_to_smallest(edges: DataFrame) -> DataFrame:
    """Adds to each edge the smallest of node ``a`` and all that it points to."""
    least = edges.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("_b")).select("_a", F.least("_a", "_b").alias("least"))
    return edges.join(least, F.col("a") == F.col("_a")).drop("_a")
