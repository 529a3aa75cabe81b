"""Streaming jobs: equal to the batch result, several micro-batches, restarts."""

import tempfile

import pytest
from pyspark.sql import functions as F

from trafficlens.operators.geocode import geocode
from trafficlens.operators.scoring import score_text
from trafficlens.sources.messages import POST_MESSAGE, decode_posts
from trafficlens.sources.tables import STATUS_MESSAGES, read_gazetteer, read_status_messages
from trafficlens.streaming import jobs


@pytest.fixture(scope="module")
def split_messages(spark, small_dir):
    """The record table split into three files by offset, plus copies of some
    records in a later file, so the stream sees several micro-batches and
    redeliveries across them."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/messages"
    recs = read_status_messages(spark, small_dir)
    recs.filter("kafka_offset < 20").write.parquet(out + "/part=0")
    recs.filter("kafka_offset >= 20 and kafka_offset < 60").write.parquet(out + "/part=1")
    recs.filter("kafka_offset >= 60").unionByName(recs.filter("kafka_offset < 10")).write.parquet(out + "/part=2")
    flat = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/flat"
    # One folder of files the stream picks up one per trigger.
    for i in range(3):
        spark.read.parquet(out + f"/part={i}").coalesce(1).write.mode("append").parquet(flat + "/in")
    return flat + "/in"


def _batch_incidents(spark, small_dir):
    recs = read_status_messages(spark, small_dir).filter("topic = 'traffic_posts'").select(
        "kafka_partition", "kafka_offset", "value"
    ).distinct()
    dec = decode_posts(recs, POST_MESSAGE).filter("text is not null")
    inc = score_text(dec, "text").filter("prediction = 1.0")
    from trafficlens.functions.text import clean_text_spaced

    inc = inc.select("kafka_partition", "kafka_offset", "text", clean_text_spaced(F.col("text")).alias("c"))
    return geocode(inc, "c", read_gazetteer(spark, small_dir), carry=["kafka_partition", "kafka_offset", "text"])


def test_detector_stream_equals_batch_and_restarts_cleanly(spark, small_dir, split_messages):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    gaz = read_gazetteer(spark, small_dir)
    out = jobs.detect_incidents_stream(spark, split_messages, gaz, work, max_files_per_trigger=1)
    streamed = out.read("incidents", jobs.INCIDENT_SCHEMA)
    n_batches = streamed.select(F.input_file_name()).distinct().count()
    got = sorted((r.kafka_partition, r.kafka_offset, r.place_id) for r in streamed.collect())
    want = sorted((r.kafka_partition, r.kafka_offset, r.place_id) for r in _batch_incidents(spark, small_dir).collect())
    assert got == want
    assert n_batches >= 2
    # Restart from the same checkpoint: nothing new, nothing twice.
    again = jobs.detect_incidents_stream(spark, split_messages, gaz, work, max_files_per_trigger=1)
    assert again.read("incidents", jobs.INCIDENT_SCHEMA).count() == len(got)
    # Window deltas add up to the timed incidents.
    windows = jobs.sum_deltas(out.read("window_deltas", jobs.WINDOW_DELTA_SCHEMA), ["window_start"], ["n_incidents"])
    assert windows.agg(F.sum("n_incidents")).first()[0] == streamed.filter("ts is not null").count()


def test_ingest_quarantines_and_publishes(spark, small_dir, split_messages):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = jobs.ingest_status_stream(spark, split_messages, work, max_files_per_trigger=1)
    published = out.read("published", jobs.PUBLISHED_SCHEMA)
    quarantined = out.read("quarantine", jobs.QUARANTINE_SCHEMA)
    firehose = read_status_messages(spark, small_dir).filter("topic = 'status_firehose'")
    n_records = firehose.select("kafka_partition", "kafka_offset").distinct().count()
    assert published.count() == published.select("kafka_partition", "kafka_offset").distinct().count()
    assert quarantined.count() + published.count() <= n_records
    assert quarantined.filter("reject_reason is null").count() == 0
    messages = out.read("messages", "kafka_partition int, kafka_offset bigint, value binary, key binary")
    assert messages.count() == published.count()
    # Each partition of the message log is numbered from 0 without gaps, over all batches.
    ends = messages.groupBy("kafka_partition").agg(F.count_distinct("kafka_offset").alias("n"), F.max("kafka_offset").alias("last"))
    assert ends.where("n <> last + 1").count() == 0
    keys = messages.select(F.from_json(F.col("key").cast("string"), jobs.ORIGIN).alias("o")).select("o.*")
    assert keys.exceptAll(published.select(keys.columns)).count() == 0


def _record(partition, offset, minute, text, day=1):
    import datetime as dt
    import json

    at = dt.datetime(2018, 5, day, 8, minute)
    value = json.dumps({"text": text, "created_at": at.strftime("%a %b %d %H:%M:%S +0000 %Y")}).encode()
    return ("traffic_posts", partition, offset, at, value)


def test_records_count_once_however_late_they_or_their_copies_arrive(spark):
    """Partition 1 lags nine days behind; a copy comes back after days. All records are made up."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    batches = [
        [_record(0, 0, 0, "a", 10), _record(0, 1, 5, "b", 10)],
        [_record(1, 0, 0, "c", 1), _record(0, 2, 0, "d", 20)],
        [_record(1, 1, 0, "e", 2), _record(0, 0, 0, "a", 10), _record(0, 2, 0, "d", 20)],
    ]
    for rows in batches:
        spark.createDataFrame(rows, STATUS_MESSAGES).coalesce(1).write.mode("append").parquet(folder + "/in")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = jobs.run_record_job(spark, folder + "/in", "traffic_posts", work, jobs.dedupe_batch, max_files_per_trigger=1)
    assert sorted(r.text for r in out.read("records", jobs.DEDUPED_SCHEMA).collect()) == ["a", "b", "c", "d", "e"]


def test_monitor_reports_a_topic_without_records(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/in"
    spark.createDataFrame([_record(0, 0, 0, "a")], STATUS_MESSAGES).write.parquet(folder)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = jobs.run_record_job(spark, folder, "no_such_topic", work, jobs.monitor_batch, empty_batches=True)
    assert [tuple(r) for r in out.read("monitor", jobs.MONITOR_SCHEMA).collect()] == [(0, None, None, None)]


def test_late_incidents_follow_from_record_order(spark):
    import datetime as dt

    from trafficlens.plans.streams import late_incidents

    def row(offset, sent, posted):
        return (0, offset, dt.datetime(2018, 5, 1, *sent), dt.datetime(2018, 5, 1, *posted))

    rows = [row(0, (8, 0), (8, 0)), row(1, (9, 30), (9, 30)), row(2, (9, 40), (8, 10)), row(3, (9, 50), (8, 40))]
    made = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, message_ts timestamp, ts timestamp")
    # At 9:30 the windows that end by 8:30 are closed: the post of 8:10 is late, that of 8:40 is not.
    got = [(r.window_start.hour, r.window_start.minute, r.n_late) for r in late_incidents(made).collect()]
    assert got == [(8, 0, 1)]
