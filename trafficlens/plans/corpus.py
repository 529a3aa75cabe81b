"""Training-corpus jobs: full snapshot and incremental refresh.

The corpus holds English 'traffic nyc' posts from the archive, cleaned for
training (matches deleted) and time-stamped. The full job replaces the
snapshot; the refresh job searches only statuses received after the point up
to which the corpus is complete and merges them in by status_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators.regions import _ensure_checkpoint_dir
from trafficlens.plans.archive import corpus_rows
from trafficlens.session import new_work_dir, path_exists, use_utc
from trafficlens.sinks.tables import read_corpus, write_corpus_snapshot
from trafficlens.sources.tables import read_statuses

_STATUS_COLS = ["status_id", "created_at", "text", "lang", "received_at", "captured_via"]


def collect_corpus(spark: SparkSession, data_dir: str, corpus_path: str) -> DataFrame:
    """Search the whole archive and replace the corpus snapshot."""
    use_utc(spark)
    statuses = read_statuses(spark, data_dir).select(*_STATUS_COLS)
    rows = corpus_rows(statuses)
    write_corpus_snapshot(rows, corpus_path)
    _write_mark(spark, corpus_path, statuses.agg(F.max("received_at")).first()[0])
    return read_corpus(spark, corpus_path)


def collect_traffic_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a first corpus snapshot: English 'traffic nyc' posts, cleaned and time-stamped."""
    return collect_corpus(spark, data_dir, new_work_dir(spark, "corpus"))


def _mark_path(corpus_path: str) -> str:
    return corpus_path.rstrip("/") + "_complete_until"


def _write_mark(spark: SparkSession, corpus_path: str, mark) -> None:
    spark.createDataFrame([(mark,)], "received_at timestamp").write.mode("overwrite").parquet(_mark_path(corpus_path))


def complete_until(spark: SparkSession, corpus_path: str):
    """The received_at up to which the corpus is complete (None before any run)."""
    if not path_exists(spark, _mark_path(corpus_path)):
        return None
    return spark.read.parquet(_mark_path(corpus_path)).first()["received_at"]


def refresh_corpus(spark: SparkSession, statuses: DataFrame, corpus_path: str) -> DataFrame:
    """Merge statuses received since the last run into the corpus snapshot.

    ``statuses`` is the archive as it stands now. Returns the merged corpus
    (status_id, text, ts) and records the new completeness point.
    """
    use_utc(spark)
    mark = complete_until(spark, corpus_path)
    archive = statuses.select(*_STATUS_COLS)
    fresh = archive if mark is None else archive.filter(F.col("received_at") > F.lit(mark))
    upto = fresh.agg(F.max("received_at")).first()[0]
    rows = corpus_rows(fresh)
    if mark is not None:
        # A later capture of a status can differ from the first one, which an earlier run has judged.
        judged = archive.filter(F.col("received_at") <= F.lit(mark)).select("status_id")
        rows = rows.join(judged, "status_id", "left_anti")
    if path_exists(spark, corpus_path):
        _ensure_checkpoint_dir(spark)
        existing = read_corpus(spark, corpus_path)
        added = rows.join(existing.select("status_id"), "status_id", "left_anti")
        # Materialise before overwriting the snapshot the merge reads from.
        merged = existing.unionByName(added.select(*existing.columns)).checkpoint()
    else:
        merged = rows
    write_corpus_snapshot(merged, corpus_path)
    if upto is not None or mark is None:
        _write_mark(spark, corpus_path, upto if mark is None or (upto is not None and upto > mark) else mark)
    return read_corpus(spark, corpus_path)


def refresh_traffic_corpus(spark: SparkSession, data_dir: str, corpus_path: str | None = None) -> DataFrame:
    """Bring the corpus up to date with the archive, as a daily job does.

    Without a corpus, one is made of all statuses received up to a day before
    the newest; the refresh then adds the last day's.
    """
    use_utc(spark)
    statuses = read_statuses(spark, data_dir)
    if corpus_path is None:
        corpus_path = new_work_dir(spark, "corpus") + "/snapshot"
        newest = statuses.agg(F.max("received_at").alias("newest"))
        earlier = statuses.join(F.broadcast(newest), F.col("received_at") <= F.col("newest") - F.expr("INTERVAL 1 DAY")).drop("newest")
        refresh_corpus(spark, earlier, corpus_path)
    return refresh_corpus(spark, statuses, corpus_path)
