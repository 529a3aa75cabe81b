"""Broker records as a stream, from Kafka or from files, and back.

All jobs take records with the same columns wherever they come from: ``topic``,
``kafka_partition``, ``kafka_offset``, ``message_ts``, ``value`` and ``key``.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.session import use_utc
from trafficlens.sources.tables import STATUS_MESSAGES

RECORDS = T.StructType([*STATUS_MESSAGES.fields, T.StructField("key", T.BinaryType())])


def _file_glob(path: str) -> str:
    # A file stream source lists a directory or a glob; '[x]' on the last
    # character turns a single file into a glob that matches only itself.
    if path.endswith(".parquet") and not path.endswith("/"):
        return re.sub(r"(.)$", r"[\1]", path)
    return path


def record_stream(spark: SparkSession, path: str, topic: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records as a stream of Parquet files, sub-folders included; copies are kept."""
    reader = spark.readStream.schema(RECORDS).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(_file_glob(path))
    return df if topic is None else df.filter(F.col("topic") == topic)


def kafka_record_stream(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """The same records read from Kafka (needs the Kafka connector on the classpath)."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    return from_kafka(reader.options(**options).load())


def from_kafka(rows: DataFrame) -> DataFrame:
    """Rows with the columns of Spark's Kafka source as records."""
    names = {"partition": "kafka_partition", "offset": "kafka_offset", "timestamp": "message_ts"}
    return rows.select("topic", *[F.col(k).alias(v) for k, v in names.items()], "value", "key")


def kafka_publisher(servers: str, topic: str) -> Callable[[DataFrame], None]:
    """Sends records to a Kafka topic; the broker numbers them itself.

    A batch that is repeated after a failure is sent again. Its messages have the
    same keys, by which readers can tell them.
    """

    def publish(records: DataFrame) -> None:
        sent = records.select("key", "value")
        sent.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()

    return publish


def topic_records(spark: SparkSession, messages: str | DataFrame, topic: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The records of one topic from a folder of files, or from a stream that the caller has opened."""
    use_utc(spark)
    if isinstance(messages, DataFrame):
        return messages.filter(F.col("topic") == topic)
    return record_stream(spark, messages, topic, max_files_per_trigger)
