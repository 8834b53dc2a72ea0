"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    `links` has the columns `a` and `b` (numbers or text). Every round points nodes at the smallest node
    that they know of, which keeps the table no larger than its links; the number of rounds
    grows with the logarithm of the longest chain. Returns `node` and `component`; nodes
    without a link to another node are left out. Every round is checkpointed.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        # Each larger neighbour of a node links to the smallest node around it.
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Each smaller neighbour, and the node itself, links to the smallest of them.
        low = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = small.where("a <> b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("b", "a").cast("long"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select("b", "b").distinct().toDF("node", "component")).distinct()
        state = now
