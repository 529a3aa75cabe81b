"""Incident episodes: repeated reports of one place merged in time.

For each place, reports ordered by time form one episode until a gap of more
than 30 minutes starts the next.

A per-place window would put every report of a busy street into one task, so
the work is split in two levels:

1. Reports are windowed per (place, hour bucket) -- a busy street spreads
   over as many tasks as it has hours -- and cut into segments at gaps over
   30 minutes. Starts of two segments are more than 30 minutes apart, so a
   bucket holds at most two segments.
2. Segments are windowed per place and merged when the gap between one
   segment's end and the next one's start is at most 30 minutes. A place has
   at most two segments per hour of its time span, however many reports it
   has, so this window stays small.

The first report of an episode (smallest ts, then partition, then offset) is
the first row of its first segment, so no per-group sort of reports is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_SECONDS = 30 * 60
BUCKET_SECONDS = 3600


def _seconds(ts: F.Column) -> F.Column:
    return F.unix_micros(ts) / F.lit(1_000_000)


def _segments(reports: DataFrame, key: str, order: list[str]) -> DataFrame:
    bucket = F.floor(F.unix_seconds(F.col("ts")) / BUCKET_SECONDS)
    rows = reports.withColumn("_bucket", bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    prev = F.lag("ts").over(w)
    rows = rows.withColumn("_start", prev.isNull() | ((_seconds(F.col("ts")) - _seconds(prev)) > GAP_SECONDS))
    rows = rows.withColumn(
        "_seg", F.sum(F.col("_start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    stats = rows.groupBy(key, "_bucket", "_seg").agg(
        F.max("ts").alias("seg_end"), F.count(F.lit(1)).alias("seg_n")
    )
    firsts = rows.filter("_start").select(key, "_bucket", "_seg", F.col("ts").alias("seg_start"), *order[1:], "text")
    return firsts.join(stats, [key, "_bucket", "_seg"])


def episodes(reports: DataFrame, key: str = "place_id") -> DataFrame:
    """One row per episode: key, episode_start, episode_end, n_reports and the
    first report's kafka_partition, kafka_offset and text.

    ``reports`` needs ``key``, ``ts`` (non-null), ``kafka_partition``,
    ``kafka_offset`` and ``text``.
    """
    order = ["ts", "kafka_partition", "kafka_offset"]
    seg = _segments(reports, key, order)
    w = Window.partitionBy(key).orderBy("seg_start", "kafka_partition", "kafka_offset")
    prev_end = F.lag("seg_end").over(w)
    seg = seg.withColumn(
        "_new", prev_end.isNull() | ((_seconds(F.col("seg_start")) - _seconds(prev_end)) > GAP_SECONDS)
    )
    seg = seg.withColumn(
        "_episode", F.sum(F.col("_new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    stats = seg.groupBy(key, "_episode").agg(
        F.max("seg_end").alias("episode_end"), F.sum("seg_n").cast("long").alias("n_reports")
    )
    firsts = seg.filter("_new").select(
        key, "_episode", F.col("seg_start").alias("episode_start"), "kafka_partition", "kafka_offset", "text"
    )
    return firsts.join(stats, [key, "_episode"]).select(
        key, "episode_start", "episode_end", "n_reports", "kafka_partition", "kafka_offset", "text"
    )


def first_reports(reports: DataFrame, key: str = "place_id") -> DataFrame:
    """One alert per episode: its first report."""
    return episodes(reports, key).select(key, "episode_start", "kafka_partition", "kafka_offset", "text")
