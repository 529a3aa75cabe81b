"""Stream queries: each runs its Structured Streaming job over the broker
record table until the input is consumed (``availableNow``) and returns the
job's output table. Work folders (checkpoints and outputs) are created below
the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.operators.classifier import load_model
from trafficlens.operators.episodes import episodes, first_reports
from trafficlens.plans.labeled import save_incident_model
from trafficlens.session import new_work_dir, use_utc, write_new_table
from trafficlens.sinks.tables import merge_incident_batches, read_merged_incidents
from trafficlens.sources.tables import read_gazetteer, read_statuses, table_path
from trafficlens.streaming import jobs


def _messages(data_dir: str) -> str:
    return table_path(data_dir, "status_messages")


def detector_outputs(spark: SparkSession, data_dir: str) -> jobs.BatchWriter:
    use_utc(spark)
    return jobs.detect_incidents_stream(
        spark, _messages(data_dir), read_gazetteer(spark, data_dir), new_work_dir(spark, "detect")
    )


def detect_incidents_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents detected in the post stream, located, one per distinct record."""
    out = detector_outputs(spark, data_dir)
    return out.read("incidents", jobs.INCIDENT_SCHEMA).select(
        "kafka_partition", "kafka_offset", "text", "ts", "place_id", "lat", "lon"
    )


def detect_incidents_trained_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Incidents that the trained classifier finds in the post stream, located.

    The model saved in ``model_dir`` is loaded once at start; without a folder,
    one is trained on the labelled posts and saved first.
    """
    use_utc(spark)
    model = load_model(model_dir or save_incident_model(spark, data_dir))
    out = jobs.detect_incidents_stream(
        spark, _messages(data_dir), read_gazetteer(spark, data_dir), new_work_dir(spark, "detect"), model=model
    )
    return out.read("incidents", jobs.INCIDENT_SCHEMA).select(
        "kafka_partition", "kafka_offset", "p_incident", "text", "ts", "place_id", "lat", "lon"
    )


def windowed_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per 15-minute window of post time, every late arrival included."""
    out = detector_outputs(spark, data_dir)
    deltas = out.read("window_deltas", jobs.WINDOW_DELTA_SCHEMA)
    return jobs.sum_deltas(deltas, ["window_start", "window_end"], ["n_incidents", "n_located"])


def late_incidents(incidents: DataFrame) -> DataFrame:
    """Per 15-minute window of post time, incidents that came after it had closed.

    A window is closed once an earlier record (by broker time, then partition and
    offset) was posted an hour after its end. This follows from the records' order
    alone, not from how the stream was cut into batches. The latest post time so
    far is found per broker minute first, then over the minutes.
    """
    timed = incidents.filter(F.col("ts").isNotNull()).withColumn("minute", F.date_trunc("minute", "message_ts"))
    minutes = timed.groupBy("minute").agg(F.max("ts").alias("latest"))  # as many rows as minutes in the stream
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select(F.col("minute").alias("_minute"), F.max("latest").over(earlier).alias("before_minute"))
    order = Window.partitionBy("minute").orderBy("message_ts", "kafka_partition", "kafka_offset")
    in_minute = F.max("ts").over(order.rowsBetween(Window.unboundedPreceding, -1))
    placed = timed.withColumn("in_minute", in_minute).join(minutes, F.col("minute").eqNullSafe(F.col("_minute")))
    closed = F.greatest("in_minute", "before_minute") - F.expr(f"INTERVAL {jobs.ALLOWED_LATENESS}")
    window = F.window("ts", jobs.WINDOW)
    late = placed.select(window.alias("w"), closed.alias("closed")).filter(F.col("w.end") <= F.col("closed"))
    return late.groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")).agg(
        F.count(F.lit(1)).alias("n_late"), F.min("closed").alias("first_late_watermark")
    )


def late_arrivals_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many incidents of each window a one-hour watermark would have dropped."""
    return late_incidents(detector_outputs(spark, data_dir).read("incidents", jobs.INCIDENT_SCHEMA))


def stream_heat_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly heat map of located incidents, kept up to date per micro-batch."""
    out = detector_outputs(spark, data_dir)
    deltas = out.read("cell_deltas", jobs.CELL_DELTA_SCHEMA)
    return jobs.sum_deltas(deltas, ["hour_start", "cell_lat", "cell_lon"], ["n_incidents"])


def _located_stream_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    inc = detect_incidents_stream(spark, data_dir)
    return inc.filter(F.col("place_id").isNotNull() & F.col("ts").isNotNull())


def incident_episodes_per_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports of one street merged into episodes split at gaps over 30 minutes."""
    eps = episodes(_located_stream_incidents(spark, data_dir))
    return eps.select("place_id", "episode_start", "episode_end", "n_reports")


def new_incident_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per incident episode: its first report."""
    return first_reports(_located_stream_incidents(spark, data_dir))


def ingest_outputs(spark: SparkSession, data_dir: str) -> jobs.BatchWriter:
    use_utc(spark)
    return jobs.ingest_status_stream(spark, _messages(data_dir), new_work_dir(spark, "ingest"))


def ingest_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firehose records validated, filtered to the tracked feed, cleaned and published."""
    return ingest_outputs(spark, data_dir).read("published", jobs.PUBLISHED_SCHEMA)


def stream_rejected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected firehose records per broker hour and reason."""
    deltas = ingest_outputs(spark, data_dir).read("reject_deltas", jobs.REJECT_DELTA_SCHEMA)
    return jobs.sum_deltas(deltas, ["hour_start", "reject_reason"], ["n_records"])


def profile_location_index_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older-shape messages indexed with profile location and raw post time."""
    use_utc(spark)
    out = jobs.run_record_job(
        spark, _messages(data_dir), "traffic_posts_v1", new_work_dir(spark, "profile-v1"), jobs.profile_location_batch
    )
    return out.read("profile_index", jobs.PROFILE_SCHEMA)


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post record once, from an at-least-once stream."""
    use_utc(spark)
    out = jobs.run_record_job(spark, _messages(data_dir), "traffic_posts", new_work_dir(spark, "dedupe"), jobs.dedupe_batch)
    return out.read("records", jobs.DEDUPED_SCHEMA)


def monitor_stream_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record count and a preview of up to 10 records for every micro-batch."""
    use_utc(spark)
    work = new_work_dir(spark, "monitor")
    out = jobs.run_record_job(spark, _messages(data_dir), "traffic_posts", work, jobs.monitor_batch, empty_batches=True)
    return out.read("monitor", jobs.MONITOR_SCHEMA)


def score_messages_with_saved_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """The post stream scored by the saved classifier, loaded once at start."""
    use_utc(spark)
    model = load_model(model_dir or save_incident_model(spark, data_dir))
    out = jobs.run_record_job(
        spark,
        _messages(data_dir),
        "traffic_posts",
        new_work_dir(spark, "score-stream"),
        lambda w: jobs.score_batch(w, model),
    )
    return out.read("scores", jobs.SCORED_SCHEMA)


def firehose_to_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole service: tracked statuses of the raw feed published as messages, and the incidents among them.

    One row per incident with the position of its firehose record, located where its text names a street.
    """
    use_utc(spark)
    service = jobs.IncidentService(spark, read_gazetteer(spark, data_dir), new_work_dir(spark, "service"))
    service.publish(_messages(data_dir))
    service.detect()
    return service.merge().select("kafka_partition", "kafka_offset", "status_id", "text", "ts", "place_id", "lat", "lon")


def stream_incident_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector's incidents of all micro-batches, merged into one table partitioned by day."""
    found = detector_outputs(spark, data_dir)
    path = new_work_dir(spark, "incident-table")
    merge_incident_batches(found, path, jobs.INCIDENT_SCHEMA)
    columns = ["kafka_partition", "kafka_offset", "text", "ts", "place_id", "lat", "lon", "day"]
    return read_merged_incidents(spark, path, jobs.INCIDENT_SCHEMA).select(*columns)


def sync_status_archive(spark: SparkSession, data_dir: str, firehose: str | DataFrame | None = None, work_dir: str | None = None) -> DataFrame:
    """The status archive with what the raw feed adds and without what it deletes.

    ``firehose`` is a folder of records or a stream of them; with the same
    ``work_dir``, a later call goes on where this one ended. The merged archive is
    written as a new table.
    """
    use_utc(spark)
    work_dir = work_dir or new_work_dir(spark, "archive-sync")
    out = jobs.run_record_job(spark, firehose if firehose is not None else _messages(data_dir), jobs.FIREHOSE_TOPIC, work_dir, jobs.archive_batch)
    captures, deletions = out.read("captures", jobs.CAPTURE_SCHEMA), out.read("deletions", "status_id bigint")
    return write_new_table(jobs.merged_archive(read_statuses(spark, data_dir), captures, deletions), "archive")
