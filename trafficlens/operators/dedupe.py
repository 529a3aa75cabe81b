"""Reduce at-least-once inputs to one row per record.

The archive holds redelivered copies of a status and the same status captured
by both the live feed and the keyword search. Every job that reasons about
statuses first keeps one row per ``status_id``: the first capture (earliest
``received_at``, then ``captured_via``).

Plan: one hash exchange on ``status_id`` and one sort inside each partition
(a ranking window). Copies of one status are few, so no key is hot; the
result stays hash-partitioned by ``status_id`` and later per-status
aggregations (geocoding, scoring joins) reuse that partitioning without a
second shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_capture(statuses: DataFrame, with_counts: bool = False) -> DataFrame:
    """One row per ``status_id``: the row with the earliest capture.

    With ``with_counts`` two columns are added: ``n_captures`` (rows sharing
    the status id) and ``n_paths`` (distinct ``captured_via`` values).
    """
    by_status = Window.partitionBy("status_id")
    ordered = by_status.orderBy(F.col("received_at").asc_nulls_last(), F.col("captured_via").asc_nulls_last())
    out = statuses.withColumn("_rank", F.row_number().over(ordered))
    if with_counts:
        out = out.withColumn("n_captures", F.count(F.lit(1)).over(by_status)).withColumn(
            # size(collect_set) over a status' handful of copies; bounded by the number of capture paths
            "n_paths",
            F.size(F.collect_set("captured_via").over(by_status)).cast("int"),
        )
    return out.filter(F.col("_rank") == 1).drop("_rank")


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per broker record.

    Redelivered copies of a record are identical rows, so a distinct over the
    projected columns is exact; it runs as a hash aggregation with map-side
    pre-aggregation and needs no sort.
    """
    return messages.distinct()
