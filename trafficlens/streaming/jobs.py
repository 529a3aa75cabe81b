"""Structured Streaming jobs over broker records.

Every job reads records with a declared schema, from Kafka or from files, and
hands each micro-batch to ``foreachBatch``. ``batches`` sees to it that every
record and every batch counts once. Aggregates are kept as additive per-batch
deltas and summed when read, so no result depends on batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions.geo import cell
from trafficlens.functions.text import clean_text_spaced
from trafficlens.functions.timestamps import parse_service_time
from trafficlens.operators.classifier import score_with_model
from trafficlens.operators.dedupe import first_capture
from trafficlens.operators.geocode import geocode
from trafficlens.operators.scoring import FIXED_INCIDENT_MODEL, TermWeights, score_text
from trafficlens.plans.archive import track_follow_flags
from trafficlens.session import make_folder
from trafficlens.sinks.tables import merge_incident_batches, read_merged_incidents
from trafficlens.sources.messages import POST_MESSAGE, POST_MESSAGE_V1, decode_posts, parse_status, utf8_text, validate_statuses
from trafficlens.sources.records import record_stream, topic_records
from trafficlens.sources.tables import STATUS_MESSAGES, STATUSES
from trafficlens.streaming.batches import RECORD_KEY, BatchWriter, run_batches, run_to_end

WINDOW = "15 minutes"
# How far post time may run ahead before an earlier 15-minute window counts as closed.
ALLOWED_LATENESS = "1 hour"
POSTS_TOPIC = "traffic_posts"
FIREHOSE_TOPIC = "status_firehose"


# ---------------------------------------------------------------- incident detector

INCIDENT_SCHEMA = (
    "kafka_partition int, kafka_offset bigint, message_ts timestamp, p_incident double, text string, ts timestamp, "
    "place_id bigint, lat double, lon double, lat_e6 int, lon_e6 int"
)
WINDOW_DELTA_SCHEMA = "window_start timestamp, window_end timestamp, n_incidents bigint, n_located bigint"
CELL_DELTA_SCHEMA = "hour_start timestamp, cell_lat bigint, cell_lon bigint, n_incidents bigint"


@dataclass
class IncidentDetector:
    """Scores decoded post records, keeps incidents, locates them and writes.

    ``model`` is either a weight table or a saved ``PipelineModel`` loaded
    once when the job starts (never retrained per batch).
    """

    spark: SparkSession
    gazetteer: DataFrame
    writer: BatchWriter
    model: TermWeights | PipelineModel = FIXED_INCIDENT_MODEL
    # Further columns of the records that incidents keep.
    carry: list[str] = field(default_factory=list)

    def score(self, posts: DataFrame) -> DataFrame:
        if isinstance(self.model, PipelineModel):
            return score_with_model(self.model, posts)
        return score_text(posts, "text", self.model)

    def incidents(self, batch: DataFrame) -> DataFrame:
        keys = [*RECORD_KEY, *self.carry, "message_ts"]
        decoded = decode_posts(batch.select(*keys, "value"), POST_MESSAGE)
        found = self.score(decoded.filter(F.col("text").isNotNull())).filter(F.col("prediction") == 1.0)
        found = found.select(
            *keys,
            "p_incident",
            "text",
            parse_service_time(F.col("created_at")).alias("ts"),
            clean_text_spaced(F.col("text")).alias("_clean"),
        )
        located = geocode(found, "_clean", self.gazetteer, carry=[*keys, "p_incident", "text", "ts"])
        return located.select(
            *keys,
            "p_incident",
            "text",
            "ts",
            "place_id",
            (F.col("lat_e6") / F.lit(1e6)).alias("lat"),
            (F.col("lon_e6") / F.lit(1e6)).alias("lon"),
            "lat_e6",
            "lon_e6",
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        inc = self.incidents(batch).persist()
        try:
            self.writer.write("incidents", inc, batch_id)
            timed = inc.filter(F.col("ts").isNotNull())
            win = F.window("ts", WINDOW)
            self.writer.write(
                "window_deltas",
                timed.groupBy(win.start.alias("window_start"), win.end.alias("window_end")).agg(
                    F.count(F.lit(1)).alias("n_incidents"), F.count("place_id").alias("n_located")
                ),
                batch_id,
            )
            self.writer.write(
                "cell_deltas",
                timed.filter(F.col("place_id").isNotNull())
                .groupBy(
                    F.date_trunc("hour", "ts").alias("hour_start"),
                    cell(F.col("lat_e6")).alias("cell_lat"),
                    cell(F.col("lon_e6")).alias("cell_lon"),
                )
                .agg(F.count(F.lit(1)).alias("n_incidents")),
                batch_id,
            )
        finally:
            inc.unpersist()


def detect_incidents_stream(
    spark: SparkSession,
    messages: str | DataFrame,
    gazetteer: DataFrame,
    work_dir: str,
    model: TermWeights | PipelineModel = FIXED_INCIDENT_MODEL,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> BatchWriter:
    """Run the streaming detector over the post topic.

    ``messages`` is a folder of record files or a stream of records, as for all
    jobs here. With ``available_now`` the job ends once the input is consumed;
    otherwise it runs every second and the caller waits for the session's queries.
    """
    writer = BatchWriter(spark, f"{work_dir}/out")
    detector = IncidentDetector(spark, gazetteer, writer, model)
    stream = topic_records(spark, messages, POSTS_TOPIC, max_files_per_trigger)
    q = run_batches(stream, detector.handle, writer, f"{work_dir}/checkpoint", available_now)
    if available_now:
        run_to_end(q)
    return writer


def sum_deltas(deltas: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    return deltas.groupBy(*keys).agg(*[F.sum(v).cast("long").alias(v) for v in values])


# ---------------------------------------------------------------- ingest


QUARANTINE_SCHEMA = "kafka_partition int, kafka_offset bigint, message_ts timestamp, reject_reason string, value binary"
PUBLISHED_SCHEMA = (
    "kafka_partition int, kafka_offset bigint, status_id bigint, text string, created_at string, "
    "geo struct<type:string,coordinates:array<double>>, coordinates struct<type:string,coordinates:array<double>>"
)
REJECT_DELTA_SCHEMA = "hour_start timestamp, reject_reason string, n_records bigint"


LOG_END_SCHEMA = "kafka_partition int, next_offset bigint"


def as_messages(published: DataFrame, log_end: DataFrame) -> DataFrame:
    """Published posts as records of the post topic, numbered on from ``log_end``.

    A message has the value ``{text, created_at, geo, coordinates}``; its key
    names the status and the firehose record that it comes from. A firehose
    partition becomes the partition of the same number, in the same order.
    """
    value = F.to_json(F.struct("text", "created_at", "geo", "coordinates"), {"ignoreNullFields": "false"})
    origin = F.to_json(F.struct("status_id", *RECORD_KEY))
    ends = log_end.withColumnRenamed("kafka_partition", "_partition")
    nth = F.row_number().over(Window.partitionBy("kafka_partition").orderBy("kafka_offset")) - 1
    numbered = published.withColumn("nth", nth).join(ends, F.col("kafka_partition").eqNullSafe(F.col("_partition")), "left")
    return numbered.select(
        F.lit(POSTS_TOPIC).alias("topic"),
        "kafka_partition",
        (F.coalesce("next_offset", F.lit(0)) + F.col("nth")).cast("long").alias("kafka_offset"),
        "message_ts",
        value.cast("binary").alias("value"),
        origin.cast("binary").alias("key"),
    )


def ingest_batch(writer: BatchWriter, publish: Callable[[DataFrame], None] | None = None) -> Callable[[DataFrame, int], None]:
    """Validate, quarantine, filter, clean and publish one firehose micro-batch.

    Messages go to files of the job's own folder, and to ``publish`` if given.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = validate_statuses(batch).persist()
        try:
            rejected = checked.filter(~F.col("valid"))
            writer.write("quarantine", rejected.select(*RECORD_KEY, "message_ts", "reject_reason", "value"), batch_id)
            writer.write(
                "reject_deltas",
                rejected.groupBy(F.date_trunc("hour", "message_ts").alias("hour_start"), "reject_reason").agg(
                    F.count(F.lit(1)).alias("n_records")
                ),
                batch_id,
            )
            statuses = parse_status(checked.filter(F.col("valid"))).select(
                *RECORD_KEY,
                "message_ts",
                F.col("status.id").alias("status_id"),
                F.col("status.text").alias("text"),
                F.col("status.lang").alias("lang"),
                F.col("status.user").alias("user"),
                F.col("status.created_at").alias("created_at"),
                F.col("status.geo").alias("geo"),
                F.col("status.coordinates").alias("coordinates"),
            )
            published = track_follow_flags(statuses).select(
                *RECORD_KEY,
                "status_id",
                clean_text_spaced(F.col("text")).alias("text"),
                "created_at",
                "geo",
                "coordinates",
                "message_ts",
            )
            writer.write("published", published.drop("message_ts"), batch_id)
            log_end = writer.read_last("log_end", LOG_END_SCHEMA).groupBy("kafka_partition").agg(F.max("next_offset").alias("next_offset"))
            messages = as_messages(published, log_end).persist()
            writer.append_once("messages", messages, batch_id)
            grown = messages.select("kafka_partition", (F.col("kafka_offset") + 1).alias("next_offset")).unionByName(log_end)
            writer.write("log_end", grown.groupBy("kafka_partition").agg(F.max("next_offset").alias("next_offset")), batch_id)
            if publish is not None:
                publish(messages)
            messages.unpersist()
        finally:
            checked.unpersist()

    return handle


def ingest_status_stream(
    spark: SparkSession,
    messages: str | DataFrame,
    work_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    publish: Callable[[DataFrame], None] | None = None,
) -> BatchWriter:
    """Stream the firehose topic through validation and the live-feed filter."""
    writer = BatchWriter(spark, f"{work_dir}/out")
    stream = topic_records(spark, messages, FIREHOSE_TOPIC, max_files_per_trigger)
    q = run_batches(stream, ingest_batch(writer, publish), writer, f"{work_dir}/checkpoint", available_now)
    if available_now:
        run_to_end(q)
    return writer


# ---------------------------------------------------------------- archive kept in step with the feed

DELETION = "delete struct<status: struct<id: bigint>>"
CAPTURE_SCHEMA = T.StructType([*STATUSES.fields, *[f for f in STATUS_MESSAGES.fields if f.name in RECORD_KEY]])


def archive_batch(writer: BatchWriter) -> Callable[[DataFrame, int], None]:
    """Sort the records of a firehose micro-batch into captures, deletions and rejected ones."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_status(validate_statuses(batch))
        deleted = F.from_json(utf8_text(F.col("value")), DELETION)["delete"]["status"]["id"]
        is_capture = F.col("valid") & F.col("status.id").isNotNull()
        parsed = parsed.withColumn("capture", is_capture).withColumn(
            "deleted_id", F.when(~is_capture & ~F.col("reject_reason").eqNullSafe("malformed"), deleted)
        )
        parsed = parsed.persist()
        try:
            own = {"status_id": F.col("status.id"), "repost_of_id": F.lit(None), "captured_via": F.lit("stream"), "received_at": F.col("message_ts")}
            fields = [own.get(f.name, F.col(f.name if f.name in RECORD_KEY else f"status.{f.name}")).cast(f.dataType).alias(f.name) for f in CAPTURE_SCHEMA]
            writer.write("captures", parsed.filter("capture").select(*fields), batch_id)
            writer.write("deletions", parsed.filter("deleted_id is not null").select(F.col("deleted_id").alias("status_id")), batch_id)
            reason = F.coalesce("reject_reason", F.lit("invalid:id")).alias("reject_reason")
            rejected = parsed.filter("not capture and deleted_id is null").select(*RECORD_KEY, "message_ts", reason, "value")
            writer.write("quarantine", rejected, batch_id)
        finally:
            parsed.unpersist()

    return handle


def merged_archive(statuses: DataFrame, captures: DataFrame, deletions: DataFrame) -> DataFrame:
    """The archive after the captures and deletions of the feed, one row per status.

    A status keeps its earliest capture; at the same time one of ``statuses`` comes
    first, then the lowest record. Deleted statuses keep a row without content, so
    that no later capture brings them back. The order of events does not matter,
    and merging the same ones again changes nothing.
    """
    record = [F.lit(None).cast(f.dataType).alias(f.name) for f in CAPTURE_SCHEMA if f.name in RECORD_KEY]
    every = first_capture(statuses.select(*STATUSES.names)).select("*", *record).unionByName(captures)
    order = Window.partitionBy("status_id").orderBy(F.col("received_at").asc_nulls_last(), *[F.col(k).asc_nulls_first() for k in RECORD_KEY])
    first = every.withColumn("_nth", F.row_number().over(order)).filter("_nth = 1")
    erased = deletions.select("status_id").distinct().withColumn("deleted", F.lit(True))
    both = first.join(erased, "status_id", "full").withColumn("deleted", F.coalesce("deleted", F.lit(False)))
    return both.select("status_id", "deleted", *[F.when(~F.col("deleted"), F.col(c)).alias(c) for c in STATUSES.names if c != "status_id"])


# ---------------------------------------------------------------- publisher and detector together

ORIGIN = "status_id bigint, kafka_partition int, kafka_offset bigint"
SERVICE_INCIDENT_SCHEMA = INCIDENT_SCHEMA + ", status_id bigint"


@dataclass
class IncidentService:
    """Publishes the tracked statuses of the firehose and finds the incidents among them.

    Publisher and detector are two streams with a checkpoint each. The detector
    reads nothing but the published messages, so either half can stop, fail and
    start again by itself. Incidents carry the position of their firehose record,
    and ``merge`` adds them to one table partitioned by day, each once.
    """

    spark: SparkSession
    gazetteer: DataFrame
    work_dir: str
    model: TermWeights | PipelineModel = FIXED_INCIDENT_MODEL

    @property
    def messages_path(self) -> str:
        return f"{self.work_dir}/publisher/out/messages"

    @property
    def table_path(self) -> str:
        return f"{self.work_dir}/incidents"

    def publish(self, firehose: str | DataFrame, available_now: bool = True, max_files_per_trigger: int | None = None) -> BatchWriter:
        return ingest_status_stream(self.spark, firehose, f"{self.work_dir}/publisher", available_now, max_files_per_trigger)

    def detect(self, messages: DataFrame | None = None, available_now: bool = True, max_files_per_trigger: int | None = None) -> BatchWriter:
        """Detect incidents in the published messages, or in a stream of the topic that they were sent to."""
        if messages is None:
            make_folder(self.spark, self.messages_path)
            messages = record_stream(self.spark, self.messages_path, POSTS_TOPIC, max_files_per_trigger)
        writer = BatchWriter(self.spark, f"{self.work_dir}/detector/out")
        detector = IncidentDetector(self.spark, self.gazetteer, writer, self.model, carry=["status_id"])

        def handle(batch: DataFrame, batch_id: int) -> None:
            origin = F.from_json(F.col("key").cast("string"), ORIGIN)
            detector.handle(batch.select(origin.alias("o"), "message_ts", "value").select("o.*", "message_ts", "value"), batch_id)

        q = run_batches(messages, handle, writer, f"{self.work_dir}/detector/checkpoint", available_now)
        if available_now:
            run_to_end(q)
        return writer

    def merge(self) -> DataFrame:
        """Add the incidents found since the last call to the incident table, and return the table."""
        found = BatchWriter(self.spark, f"{self.work_dir}/detector/out")
        merge_incident_batches(found, self.table_path, SERVICE_INCIDENT_SCHEMA)
        return read_merged_incidents(self.spark, self.table_path, SERVICE_INCIDENT_SCHEMA)


# ---------------------------------------------------------------- simple record jobs


PROFILE_SCHEMA = "kafka_partition int, kafka_offset bigint, text string, location string, timestamp_raw string"
DEDUPED_SCHEMA = "kafka_partition int, kafka_offset bigint, message_ts timestamp, text string, created_at string"
SCORED_SCHEMA = "kafka_partition int, kafka_offset bigint, p_incident double, prediction double"
MONITOR_SCHEMA = "n_records bigint, kafka_partition int, kafka_offset bigint, text string"


def profile_location_batch(writer: BatchWriter) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_posts(batch.select(*RECORD_KEY, "value"), POST_MESSAGE_V1, object_flag=True)
        objects = decoded.filter(F.col("is_object"))
        location = F.when(F.col("location") != "None", F.col("location"))
        writer.write(
            "profile_index",
            objects.select(*RECORD_KEY, "text", location.alias("location"), F.col("created_at").alias("timestamp_raw")),
            batch_id,
        )

    return handle


def dedupe_batch(writer: BatchWriter) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_posts(batch.select(*RECORD_KEY, "message_ts", "value"), POST_MESSAGE)
        writer.write("records", decoded.select(*RECORD_KEY, "message_ts", "text", "created_at"), batch_id)

    return handle


def score_batch(writer: BatchWriter, model: PipelineModel | TermWeights) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_posts(batch.select(*RECORD_KEY, "value"), POST_MESSAGE).filter(F.col("text").isNotNull())
        if isinstance(model, PipelineModel):
            scored = score_with_model(model, decoded.select(*RECORD_KEY, "text"))
        else:
            scored = score_text(decoded.select(*RECORD_KEY, "text"), "text", model)
        writer.write("scores", scored.select(*RECORD_KEY, "p_incident", "prediction"), batch_id)

    return handle


def monitor_batch(writer: BatchWriter, sample: int = 10) -> Callable[[DataFrame, int], None]:
    """Count a micro-batch and keep a preview of its first decoded texts."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_posts(batch.select(*RECORD_KEY, "value"), POST_MESSAGE)
        first = decoded.orderBy(*RECORD_KEY).limit(sample).agg(F.collect_list(F.struct(*RECORD_KEY, "text")).alias("r"))
        preview = first.select(F.explode_outer("r").alias("r")).select("r.*")  # one empty row without records
        writer.write("monitor", preview.select(F.lit(batch.count()).cast("long").alias("n_records"), "*"), batch_id)

    return handle


def run_record_job(
    spark: SparkSession,
    messages: str | DataFrame,
    topic: str,
    work_dir: str,
    handler_factory: Callable[[BatchWriter], Callable[[DataFrame, int], None]],
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    empty_batches: bool = False,
) -> BatchWriter:
    writer = BatchWriter(spark, f"{work_dir}/out")
    stream = topic_records(spark, messages, topic, max_files_per_trigger)
    handler = handler_factory(writer)
    q = run_batches(stream, handler, writer, f"{work_dir}/checkpoint", available_now, empty_batches=empty_batches)
    if available_now:
        run_to_end(q)
    return writer
