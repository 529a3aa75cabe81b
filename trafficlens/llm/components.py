"""Connected components of a large set of links, as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.tables import stage_table


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links (a long, b long)`` with the smallest node it can reach.

    Alternates two steps until no link changes: every node points its larger
    neighbours at its smallest neighbour, then every node points its smaller
    neighbours there. The number of steps grows with the logarithm of the
    longest chain. Each step aggregates before it shuffles and is written to
    the shared folder, so nothing is gathered in one task or on the driver.
    Returns ``(node, component)``; an empty input gives an empty result.
    """
    now = stage_table(_downward(links), "links")
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = _downward(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = stage_table(_downward(small.unionByName(least.select("a", F.col("m").alias("b")))), "links")
    leaves = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return leaves.unionByName(roots)


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node to its smaller one."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
