"""Connected components of a link table, by repeated joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelchurn.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Label every node of ``links(a, b)`` with the least node it is connected to.

    Returns ``(node, component)`` for nodes with a link to another node. Each pass hangs the larger
    neighbours of a node, then the smaller ones, below its least neighbour; the number of passes
    grows with the logarithm of the longest chain, and a node with many links never has them in one
    row. Only aggregates with partial sums and joins are used.
    """
    edges = scratch.table(_ordered(links), f"{name}-0")
    before = None
    for step in range(1, 200):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        hung = both.join(least, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("m", "a").alias("b"))
        large = _ordered(hung)
        low = large.groupBy("b").agg(F.min("a").alias("m"))
        small = _ordered(large.join(low, "b").select(F.col("a"), F.col("m").alias("b")).union(
            low.select(F.col("b").alias("a"), F.col("m").alias("b"))))
        edges = scratch.table(small, f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("component")).union(
        edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())


def _ordered(pairs: DataFrame) -> DataFrame:
    """Distinct pairs with a < b."""
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")) \
        .where("a < b").distinct()
