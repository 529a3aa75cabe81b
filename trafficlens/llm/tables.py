"""Shared helpers: reading the corpus tables and cutting lineage with written tables."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.session import new_work_dir


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stage_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then start from files that every executor sees, so losing an
    executor never repeats the work before this point.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class ScratchTables:
    """Tables that a job writes for itself and deletes once later tables replace them."""

    def __init__(self) -> None:
        self._held: list[tuple[DataFrame, str]] = []

    def stage(self, df: DataFrame, purpose: str) -> DataFrame:
        """Like ``stage_table``, and remembered for ``drop``."""
        spark = df.sparkSession
        path = new_work_dir(spark, purpose)
        df.write.option("compression", "zstd").parquet(path)
        table = spark.read.schema(df.schema).parquet(path)
        self._held.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this object wrote; others are left alone.

        Spark deletes the shuffle files of finished steps only when the driver
        collects its garbage, so that is asked for too.
        """
        for table, path in [x for x in self._held if any(x[0] is t for t in tables)]:
            folder = table.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)
            self._held = [x for x in self._held if x[0] is not table]
        gc.collect()
        SparkSession.active()._jvm.System.gc()


def free_name(df: DataFrame, name: str) -> str:
    """A column name that ``df`` does not have yet, in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_of(df: DataFrame, column: str = "text"):
    """The text column with null read as the empty string."""
    return F.coalesce(df[column].cast("string"), F.lit(""))
