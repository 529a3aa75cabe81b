"""Rank rows of a table of any size without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.session import write_new_table

# ``monotonically_increasing_id`` keeps the partition above this many bits and the place in it below.
_PLACE_BITS = 33


def with_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add the place of each row in ``order``, from 1 without gaps.

    Spark deals the rows into ranges and sorts each; only the ranges' sizes are
    added up. ``order`` must decide between any two rows.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = write_new_table(ranged.withColumn("_id", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("_id", _PLACE_BITS)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))  # a row for each range
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    starts = F.broadcast(sizes.select("_part", before.alias("_before")))
    place = F.col("_id").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)) + F.col("_before") + 1
    return placed.withColumn("_part", part).join(starts, "_part").withColumn(name, place).drop("_id", "_part", "_before")
