"""Publisher, detector and incident table: restarts and failures lose and repeat nothing."""

import tempfile

import pytest
from pyspark.sql import functions as F

from trafficlens.functions.text import clean_text_spaced
from trafficlens.operators.geocode import geocode
from trafficlens.operators.scoring import score_text
from trafficlens.sources.tables import read_gazetteer, read_status_messages
from trafficlens.streaming import batches, jobs


@pytest.fixture()
def firehose(spark, small_dir):
    """Adds parts of the firehose records to a folder, one file each; the last part repeats earlier records."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/in"
    records = read_status_messages(spark, small_dir).filter("topic = 'status_firehose'")
    parts = [records.filter("kafka_offset < 9"), records.filter("kafka_offset between 9 and 25"), records.filter("kafka_offset > 25 or kafka_offset < 5")]

    def add(part):
        parts[part].coalesce(1).write.mode("append").parquet(folder)
        return folder

    return add


def _break_once(monkeypatch, owner, name):
    """The next call of a method fails, as when the process dies there."""
    whole = getattr(owner, name)

    def fail(*args, **kwargs):
        monkeypatch.setattr(owner, name, whole)
        raise RuntimeError("made to fail")

    monkeypatch.setattr(owner, name, fail)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_either_half_can_stop_fail_and_start_again(spark, small_dir, firehose, monkeypatch):
    places = read_gazetteer(spark, small_dir)
    service = jobs.IncidentService(spark, places, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    service.detect()  # the detector may start first
    assert service.merge().count() == 0
    service.publish(firehose(0))
    service.detect()
    service.merge()
    # The publisher dies after writing its messages and before its batch counts; the detector reads them already.
    _break_once(monkeypatch, batches.BatchWriter, "finish")
    with pytest.raises(Exception, match="made to fail"):
        service.publish(firehose(1))
    service.detect()
    service.publish(firehose(2), max_files_per_trigger=1)
    # The detector dies before its batch counts, then runs again.
    _break_once(monkeypatch, batches.BatchWriter, "finish")
    with pytest.raises(Exception, match="made to fail"):
        service.detect()
    service.detect()
    table = service.merge()
    assert _rows(service.merge()) == _rows(table)

    published = batches.BatchWriter(spark, f"{service.work_dir}/publisher/out").read("published", jobs.PUBLISHED_SCHEMA)
    at_once = jobs.ingest_status_stream(spark, f"{firehose(2)}", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert _rows(published) == _rows(at_once.read("published", jobs.PUBLISHED_SCHEMA))
    keys = ["kafka_partition", "kafka_offset", "status_id", "text"]
    found = score_text(published, "text").filter("prediction = 1.0").select(*keys, clean_text_spaced(F.col("text")).alias("clean"))
    want = geocode(found, "clean", places, carry=keys).select(*keys, "place_id")
    assert _rows(table.select(*keys, "place_id")) == _rows(want) and want.count() > 0


def test_offsets_join_to_ranges(spark):
    made = [(0, 5, 5), (0, 0, 2), (0, 3, 3), (0, 1, 1), (None, 7, 7), (1, 0, 9), (1, 2, 3), (1, 11, 12), (None, 8, 8)]
    ranges = spark.createDataFrame(made, "kafka_partition int, first_offset long, last_offset long")
    got = {tuple(r) for r in batches.offset_ranges(ranges).collect()}
    assert got == {(0, 0, 3), (0, 5, 5), (None, 7, 8), (1, 0, 9), (1, 11, 12)}


SCHEMA = "kafka_partition int, kafka_offset bigint, text string, ts timestamp"


def _found(spark, root, run, batch_id, rows, finish=True):
    """Made-up incidents, written as the detector does."""
    writer = batches.BatchWriter(spark, root)
    writer.run = run
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, text string, ts string").withColumn("ts", F.to_timestamp("ts"))
    writer.write("incidents", df, batch_id)
    if finish:
        writer.finish(batch_id, df)
    return writer


def test_progress_stays_small(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    writer = batches.BatchWriter(spark, root)
    writer.run = "a"
    for i in range(5):
        writer.finish(i, spark.createDataFrame([(0, 2 * i), (0, 2 * i + 1)], "kafka_partition int, kafka_offset bigint"))
    assert writer.progress().count() == 2 and writer.finished() == {"a": 4}
    assert len(writer._versions()) == 2
