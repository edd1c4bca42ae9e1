"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.llm.batches import stored


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every end of the edges ``a, b``; a component is its smallest id.

    Nodes are linked to the smallest of their neighbours, in turn for the larger and the smaller
    neighbours, until nothing changes. That takes about as many turns as the logarithm of the
    graph's size, and no step needs all edges of a node in one place.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stored(edges.where("a <> b").select(larger, smaller).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("root"))
        joined = edges.join(least, "a")
        kept = joined.select("a", F.col("root").alias("b"))
        moved = joined.where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = stored(kept.unionByName(moved).distinct())
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
