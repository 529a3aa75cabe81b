"""Session helpers: time zone, work folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest lookup table (in rows) that is shipped to every task as a broadcast.
# The gazetteer is about 540 rows; a vocabulary is capped at its fitted size.
BROADCAST_MAX_ROWS = 200_000


def use_utc(spark: SparkSession) -> None:
    """Settings that results depend on.

    The time zone is UTC, as all post times are UTC instants. JSON objects that
    repeat a key are read like others; the last value counts.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, lineage cuts and job outputs live below it, so a
    lost executor never takes state with it. The folder must be set by whoever
    creates the session (cluster config, or a test fixture).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session (tests, notebooks) may use a fresh local
        # folder; it is recorded on the session so every job of it shares it.
        root = tempfile.mkdtemp(prefix="trafficlens-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store prefix) before running stream or "
            "iterative jobs"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def write_new_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table below the shared work folder and return that table."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return ``broadcast(df)`` when ``df`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame
    is returned unchanged and Spark plans a shuffle join instead, so a lookup
    table that outgrows memory degrades to a slower plan rather than failing.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def _folder(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, found = _folder(spark, path)
    return fs.exists(found)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, found = _folder(spark, path)
    fs.mkdirs(found)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if there is no such folder."""
    fs, found = _folder(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(found)] if fs.exists(found) else []


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself in this run."""
    fs, found = _folder(spark, path)
    fs.delete(found, True)
