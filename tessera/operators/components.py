"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Give every node of ``edges`` (columns ``a``, ``b`` of one type that sorts) the smallest node it is linked to.

    Returns ``node``, ``component``; nodes without an edge to another node do not appear.
    Each round re-hangs a node's neighbours below the smallest of them (first the larger
    neighbours, then the smaller ones) until only stars around the smallest nodes remain.  The
    work of a round is sums and joins over edges, so no component is gathered in one place, and
    each round ends in a checkpoint that bounds what a lost executor costs.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    for _ in range(max_rounds):
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        hung = edges.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = hung.where("a != b").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
