"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.llm.common import stage


def _stars(edges: DataFrame) -> DataFrame:
    """One round that hangs neighbours under the smallest node they can see.

    Each node's larger neighbours move to the smallest node next to it, then
    each node and its smaller neighbours do. Minima are aggregates joined back,
    so a node with very many neighbours is never gathered in one place.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    large = stage(large, "large-star")
    least = large.groupBy("a").agg(F.min("b").alias("low"))
    moved = large.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    small = least.select("a", F.col("low").alias("b")).unionByName(moved).distinct()
    return stage(small, "small-star")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node with an edge; the component is its smallest node.

    ``edges`` has integer columns ``a, b``; loops and repeated edges do no harm.
    The number of rounds grows with the logarithm of the longest path.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stage(edges.where("a <> b").select(larger, smaller).distinct(), "edges")
    state = None
    while True:
        edges = _stars(edges)
        now = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            break
        state = now
    centres = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        centres.select("node", F.col("node").alias("component"))
    )
