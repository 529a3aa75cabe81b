"""Exactly-once outputs for ``foreachBatch`` jobs over broker records.

A job's outputs lie below one folder, one sub-folder for each table, run and
micro-batch; a run is named after its checkpoint. What the job has done so far
is one small table: the last finished batch of each run, and the offsets seen in
each broker partition as ranges. It is written anew after every batch, so a
batch reads and writes the same few rows however long the job has been running.
A batch counts once this table lists it, which makes replays after a restart
harmless, and a record counts once however late it or a copy of it arrives.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trafficlens.session import delete_folder, list_folder, path_exists

RECORD_KEY = ["kafka_partition", "kafka_offset"]
# A row with a run tells its last finished batch; a row without one is a range of seen offsets.
PROGRESS_SCHEMA = "run string, batch_id bigint, kafka_partition int, first_offset bigint, last_offset bigint"
# Offsets of one broker partition are merged in stretches of this many first.
OFFSETS_PER_STRETCH = 100_000


def offset_ranges(ranges: DataFrame, within: list[str] | None = None) -> DataFrame:
    """Join ranges of offsets that touch or overlap, for each broker partition (and ``within``)."""
    keys = ["kafka_partition", *(within or [])]
    order = Window.partitionBy(*keys).orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first_offset") <= F.col("reached") + 1, 0).otherwise(1)
    numbered = ranges.withColumn("reached", reached).withColumn("range", F.sum(begins).over(order))
    joined = numbered.groupBy(*keys, "range").agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"))
    return joined.select("kafka_partition", "first_offset", "last_offset")


class BatchWriter:
    """Writes and reads the outputs below ``root``, one folder per table, run and batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run = "none"
        self._written: list[str] = []

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def batch_folder(self, name: str, batch_id: int) -> str:
        return f"{self.table(name)}/run={self.run}/batch_id={batch_id}"

    def _versions(self) -> list[int]:
        return sorted(int(name.split("=")[1]) for name in list_folder(self.spark, self.table("progress")))

    def progress(self) -> DataFrame:
        """What the job has done so far; the newest complete table of progress."""
        for version in reversed(self._versions()):
            path = f"{self.table('progress')}/version={version}"
            if path_exists(self.spark, path + "/_SUCCESS"):
                return self.spark.read.schema(PROGRESS_SCHEMA).parquet(path)
        return self.spark.createDataFrame([], PROGRESS_SCHEMA)

    def finished(self) -> dict[str, int]:
        """The last finished batch of each run; batches of a run finish in order."""
        return {r["run"]: r["batch_id"] for r in self.progress().where("run is not null").collect()}

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Write one output of a batch, in place of what an unfinished attempt left."""
        df.write.mode("overwrite").parquet(self.batch_folder(name, batch_id))

    def append_once(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Write an output that other streams read while it grows.

        Files that such a stream may already have listed are never replaced. An
        attempt that broke off can leave rows twice, with the same record keys.
        """
        folder = self.batch_folder(name, batch_id)
        if not path_exists(self.spark, folder + "/_SUCCESS"):
            df.write.mode("append").parquet(folder)

    def finish(self, batch_id: int, records: DataFrame) -> None:
        """Make the batch count, and remember its records."""
        before = self.progress()
        stretch = F.floor(F.col("kafka_offset") / OFFSETS_PER_STRETCH).alias("stretch")
        new = records.select("kafka_partition", F.col("kafka_offset").alias("first_offset"), F.col("kafka_offset").alias("last_offset"), stretch)
        old = before.where("run is null").select("kafka_partition", "first_offset", "last_offset")
        seen = offset_ranges(old.unionByName(offset_ranges(new, ["stretch"])))
        runs = self.spark.createDataFrame([(r, b) for r, b in (self.finished() | {self.run: batch_id}).items()], "run string, batch_id bigint")
        path = f"{self.table('progress')}/version={max(self._versions(), default=0) + 1}"
        runs.unionByName(seen, allowMissingColumns=True).coalesce(1).write.parquet(path)
        self._written.append(path)
        for old_path in self._written[:-2]:
            delete_folder(self.spark, old_path)
        self._written = self._written[-2:]

    def read(self, name: str, schema: str | T.StructType, after: dict[str, int] | None = None) -> DataFrame:
        """The rows of all finished batches; with ``after``, only of later batches than those named there."""
        finished = self.finished()
        if not finished or not path_exists(self.spark, self.table(name)):
            return self.spark.createDataFrame([], schema)
        wanted = F.lit(False)
        for run, last in finished.items():
            wanted = wanted | ((F.col("run") == run) & F.col("batch_id").between((after or {}).get(run, -1) + 1, last))
        fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else T.StructType(list(schema))
        table = self.spark.read.schema(fields.add("run", "string").add("batch_id", "long")).parquet(self.table(name))
        return table.filter(wanted).drop("run", "batch_id")

    def read_last(self, name: str, schema: str) -> DataFrame:
        """The rows that the last finished batch of each run wrote."""
        return self.read(name, schema, {run: last - 1 for run, last in self.finished().items()})

    def unseen(self, batch: DataFrame) -> DataFrame:
        """The records of ``batch`` that no earlier batch of any run had, once each."""
        seen = self.progress().where("run is null").select(F.col("kafka_partition").alias("_partition"), "first_offset", "last_offset")
        known = F.col("kafka_partition").eqNullSafe(F.col("_partition")) & F.col("kafka_offset").between(F.col("first_offset"), F.col("last_offset"))
        return batch.dropDuplicates(RECORD_KEY).join(seen, known, "left_anti")


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    writer: BatchWriter,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "1 second",
    empty_batches: bool = False,
) -> StreamingQuery:
    """Run ``handle`` on the new records of every micro-batch, once per batch id.

    Batches without new records are passed on only with ``empty_batches``.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        writer.run = checkpoint_id(batch.sparkSession, checkpoint)
        if writer.finished().get(writer.run, -1) >= batch_id:
            return
        new = writer.unseen(batch).persist()
        try:
            if empty_batches or not new.isEmpty():
                handle(new, batch_id)
                writer.finish(batch_id, new)
        finally:
            new.unpersist()

    w = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()


def checkpoint_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gives a query when it first writes the checkpoint."""
    return "r" + re.sub(r"[^0-9a-f]", "", spark.read.text(f"{checkpoint}/metadata").first()[0].split(":")[1])


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
