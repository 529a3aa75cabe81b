"""Readers for the archive tables, always with a declared schema.

Declaring the schema avoids an inference pass over the files and pins the
types every later operator relies on. Column selection and filters applied by
callers are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ]
)

USER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)

STATUSES = T.StructType(
    [
        T.StructField("status_id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("user", USER),
        T.StructField("geo", POINT),
        T.StructField("coordinates", POINT),
        T.StructField("repost_of_id", T.LongType()),
        T.StructField("captured_via", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

STATUS_MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("message_ts", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

LABELED_POSTS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("class", T.IntegerType()),
    ]
)

GAZETTEER = T.StructType(
    [
        T.StructField("place_id", T.LongType()),
        T.StructField("street_key", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("place_rank", T.IntegerType()),
        T.StructField("lat_e6", T.IntegerType()),
        T.StructField("lon_e6", T.IntegerType()),
    ]
)

DETECTOR_BATCHES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("oldest_message_ts", T.TimestampType()),
    ]
)

SCHEMAS = {
    "statuses": STATUSES,
    "status_messages": STATUS_MESSAGES,
    "labeled_posts": LABELED_POSTS,
    "gazetteer": GAZETTEER,
    "detector_batches": DETECTOR_BATCHES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one archive table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statuses")


def read_status_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "status_messages")


def read_labeled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_posts")


def read_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gazetteer")


def read_labeled_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a labelled CSV export (header row) with a declared schema.

    Without a schema the labelled-post schema is used; types are never
    inferred, which would cost an extra pass over the file.
    """
    return spark.read.csv(path, header=True, schema=schema or LABELED_POSTS)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON lines; infer the schema only when none is given (batch only)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
