"""Queries over broker records (batch reads of the record table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators.dedupe import distinct_records
from trafficlens.session import new_work_dir, use_utc, write_new_table
from trafficlens.sources.inference import common_kind, infer_fields, struct_of
from trafficlens.sources.messages import POST_MESSAGE, as_object, decode_posts, field_paths, utf8_text, validate_statuses
from trafficlens.sources.tables import read_status_messages, read_table

POSTS_TOPIC = "traffic_posts"
POSTS_V1_TOPIC = "traffic_posts_v1"
FIREHOSE_TOPIC = "status_firehose"


def _topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    use_utc(spark)
    return read_status_messages(spark, data_dir).filter(F.col("topic") == topic)


def decode_post_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned-post records decoded into typed columns; copies kept."""
    records = _topic(spark, data_dir, POSTS_TOPIC).select("kafka_partition", "kafka_offset", "value")
    return decode_posts(records, POST_MESSAGE)


def validate_raw_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each firehose record (copies once) with valid / reject_reason.

    Rejected records are also written to a quarantine table, with their value.
    """
    records = distinct_records(_topic(spark, data_dir, FIREHOSE_TOPIC).select("kafka_partition", "kafka_offset", "value"))
    checked = write_new_table(validate_statuses(records), "checked")
    write_new_table(checked.where("not valid").drop("valid"), "quarantine")
    return checked.select("kafka_partition", "kafka_offset", "valid", "reject_reason")


def load_messages_inferred_schema(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Load the JSON records of each topic into a table of their own, and report the schema found.

    Below ``tables_dir`` each topic gets a table with its name, with one row for
    each JSON object; other values go to the table ``quarantine``. Field names
    are case-sensitive. Returns one row per topic and path.
    """
    use_utc(spark)
    tables_dir = tables_dir or new_work_dir(spark, "topics")
    records = distinct_records(read_status_messages(spark, data_dir).select("topic", "kafka_partition", "kafka_offset", "value"))
    text = utf8_text(F.col("value"))
    parsed = write_new_table(records.select("*", text.alias("json"), as_object(text, "variant").alias("object")), "parsed")
    parsed.where("object is null").drop("object", "json").write.parquet(f"{tables_dir}/quarantine")
    objects = parsed.where("object is not null")
    fields = infer_fields(objects, ["topic"], "object")
    types: dict[str, list] = {}
    for row in fields.collect():  # the schemas
        types.setdefault(row["topic"], []).append(row)
    case = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")  # keys that differ in case only are different columns
    try:
        for topic, rows in types.items():
            typed = objects.where(F.col("topic") == topic).select(F.from_json("json", struct_of(rows)).alias("r")).select("r.*")
            typed.write.parquet(f"{tables_dir}/{topic}")
    finally:
        spark.conf.set("spark.sql.caseSensitive", case)
    # A key that holds a dot can give the path of a nested field.
    kinds = common_kind(F.collect_set("data_type"))
    return fields.groupBy("topic", "path").agg(kinds.alias("data_type"), F.sum("n_values").alias("n_values"))


# The detector starts a micro-batch every second.
TRIGGER_MICROS = 1_000_000


def detector_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch of the detector: attempts, rows, processing time and lag of the oldest record.

    The figures are those of the last attempt that finished; batches that never
    finished have attempts only.
    """
    use_utc(spark)
    attempts = read_table(spark, data_dir, "detector_batches").dropDuplicates(["run_id", "batch_id", "attempt"])
    figures = F.when(F.col("finished_at").isNotNull(), F.struct("attempt", "started_at", "finished_at", "n_rows", "oldest_message_ts"))
    last = attempts.groupBy("run_id", "batch_id").agg(F.count(F.lit(1)).alias("n_attempts"), F.max(figures).alias("last"))
    ended = F.unix_micros("last.finished_at")
    took = ended - F.unix_micros("last.started_at")
    return last.select(
        "run_id",
        "batch_id",
        "n_attempts",
        "last.n_rows",
        F.floor(took / 1000).alias("processing_ms"),
        F.floor((ended - F.unix_micros("last.oldest_message_ts")) / 1000).alias("lag_ms"),
        (took > TRIGGER_MICROS).alias("over_trigger"),
    )


def profile_message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which JSON field paths the records of each topic carry, and how often non-null."""
    use_utc(spark)
    records = distinct_records(
        read_status_messages(spark, data_dir).select("topic", "kafka_partition", "kafka_offset", "value")
    )
    paths = field_paths(records, ["topic", "kafka_partition", "kafka_offset"])
    return paths.groupBy("topic", "field_path").agg(
        F.count(F.lit(1)).alias("n_records"), F.count(F.when(F.col("non_null"), 1)).alias("n_non_null")
    )
