"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackbook.llm.common import staged


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b); root is the smallest node reachable.

    Each pass hangs the neighbours of every node below its smallest neighbour: first the
    larger ones, then the smaller ones.  Minima are pre-aggregated and joined back, so a
    node with very many links is never gathered in one task, and the joins can be split.
    A pass that changes nothing ends the loop.  Self-links add no node; no links, no rows.
    """
    pairs = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a > b").distinct(), "links")
    before = None
    while True:
        size = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if size == before or size[0] == 0:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = size
        ends = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ends.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = (pairs.select(F.col("b").alias("a"), F.col("a").alias("up")).join(least, "a")
                  .select(F.col("up").alias("a"), F.col("low").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(least, "a").filter("b > low")
                   .select(F.col("b").alias("a"), F.col("low").alias("b")))
        pairs = staged(smaller.unionAll(least.select("a", F.col("low").alias("b"))).distinct(), "links")
