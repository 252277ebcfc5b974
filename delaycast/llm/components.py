"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.settle import settle


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links reach from it.

    ``edges`` has two columns of equal type, in any direction; repeated edges and
    loops do no harm. Nodes without an edge to another node are left out.

    In each round every node hands its larger, then its smaller neighbours to the
    smallest node it knows, which halves the paths. When a round changes nothing,
    every node points at the smallest of its component. Edges stay rows
    throughout, so a component may be of any size. The smallest neighbours are settled
    before each join, so that Spark can split the edges of a node that has very many.
    """
    one, other = edges.columns
    links = settle(
        edges.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b")).where("a != b").distinct()
    )
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        lows = settle(_lowest(both).select("a", F.least("a", "low").alias("low")))
        handed = both.where("b > a").join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lows = settle(_lowest(handed))
        moved = handed.join(lows, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = settle(moved.union(lows.select("a", "low")).distinct())
