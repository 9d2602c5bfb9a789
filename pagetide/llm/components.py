"""Connected components of a graph given as links between pairs of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm import staging


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (a, b) the smallest node it can reach: (node, component).

    Every round hangs each node's neighbours onto the smallest of them, first its
    larger neighbours and then its smaller ones, until only stars are left.  The
    number of rounds grows with the logarithm of the longest chain.  A node's
    neighbours are never gathered; nulls and self-links are ignored.
    """
    edges = staging.written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = staging.written(_smallest_neighbour(both), "neighbours")
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        larger = staging.written(larger, "links")
        least = staging.written(_smallest_neighbour(larger), "neighbours")
        smaller = larger.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = staging.written(smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        # Unchanged edges after a round mean that every component is a star around its smallest node.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
