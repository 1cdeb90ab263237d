"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges``.

    ``edges`` has the columns ``a`` and ``b``.  Each round hangs every node's
    neighbours on the smallest of them, first those above the node and then
    those below it, which halves the distances to the smallest node.  Rounds
    are checkpointed and stop when no edge changes.
    """

    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first())

    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    before, now = None, state(current)
    while now != before:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        above = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = above.groupBy("a").agg(F.min("b").alias("low"))
        below = above.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        current = below.union(lowest.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        before, now = now, state(current)
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))
