"""Connected components of a table of links, by repeated min-label stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import saved


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every linked node.

    Each round points the neighbours of a node at the smallest of them, first
    those above the node, then those below.  Groups shrink to stars in a number
    of rounds that grows with the logarithm of their width.  Every round is made
    of aggregates and equi-joins over links and is written before the next one.
    """
    above, below = F.greatest(left, right).alias("u"), F.least(left, right).alias("v")
    now = saved(links.select(above, below).where("u <> v").distinct())
    state = None
    while True:
        ends = now.select("u", "v").union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = ends.groupBy(F.col("u").alias("of")).agg(F.min("v").alias("m")).select("of", F.least("of", "m").alias("m"))
        large = ends.where("v > u").join(lowest, F.col("u") == F.col("of")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        lowest = large.groupBy(F.col("u").alias("of")).agg(F.min("v").alias("m"))
        small = large.join(lowest, F.col("u") == F.col("of"))
        stars = small.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("s"))
        now = saved(stars.select("s.u", "s.v").where("u <> v").distinct())
        seen = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if seen == state:
            break
        state = seen
    centres = now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(centres)
