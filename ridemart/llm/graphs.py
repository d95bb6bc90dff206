"""Connected components of links between documents, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ridemart.session import cut


def components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (columns a, b): node, component.

    A component is named by its least node.  Alternates two steps that hang every node's
    neighbours on the least of them, first the greater neighbours and then the lesser ones,
    until nothing changes; the number of steps grows with the logarithm of the longest chain.
    Self-links and repeated links are harmless; nodes without links are not returned.
    """

    def hang(edges: DataFrame, greater: bool) -> DataFrame:
        least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        joined = edges.join(least, "a")
        if greater:
            return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least).where("a > b").distinct()

    def settle(edges: DataFrame) -> tuple[DataFrame, dict]:
        seen = Observation()
        digest = F.bit_xor(F.xxhash64("a", "b")).alias("digest")
        return cut(edges.observe(seen, F.count(F.lit(1)).alias("rows"), digest)), seen.get

    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, now = settle(pairs.distinct())
    before = None
    while now["rows"] and now != before:
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges, now = settle(hang(hang(both, greater=True), greater=False))
    named = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return named.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
