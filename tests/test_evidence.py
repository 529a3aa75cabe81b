"""Misspelt streets, places by evidence, lead times, labelling queue and archive sync. All rows are made up."""

import datetime as dt
import itertools
import json
import random
import tempfile

from pyspark.sql import functions as F

from test_made_archive import  GAZETTEER, STATUSES, at, status
from trafficlens.operators import classifier
from trafficlens.operators.geocode import slips
from trafficlens.operators.ranking import with_rank
from trafficlens.plans import archive, labeled, streams
from trafficlens.sources.tables import SCHEMAS


def archive_of(spark, **tables):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_slips_are_all_words_one_slip_away(spark):
    word, letters = "abcab", "abcdefghijklmnopqrstuvwxyz0123456789"
    want = {word[:i] + word[i + 1 :] for i in range(5)} | {word[:i] + c + word[i:] for i in range(6) for c in letters}
    want |= {word[:i] + c + word[i + 1 :] for i in range(5) for c in letters}
    want |= {word[:i] + word[i + 1] + word[i] + word[i + 2 :] for i in range(4)}
    got = spark.createDataFrame([(word,)], "w string").select(slips(F.col("w"))).first()[0]
    assert len(got) == len(set(got)) and set(got) == want - {word}


PLACES = GAZETTEER + [(5, "Ashfield Ave", "Ashfield Avenue", "North", 1, 41_400_000, -73_400_000), (6, "w 81st st", "", "North", 1, 0, 0)]


def test_ranks_have_no_gaps(spark):
    random.seed(2)
    values = [(random.randrange(50), i) for i in range(5000)]
    made = spark.createDataFrame(values, "a int, b int").repartition(7)
    got = with_rank(made, [F.col("a").desc(), F.col("b")]).orderBy("rank").collect()
    assert [(r["a"], r["b"]) for r in got] == sorted(values, key=lambda v: (-v[0], v[1]))
    assert [r["rank"] for r in got] == list(range(1, 5001))


def test_unlabelled_texts_are_ranked_by_doubt(spark, small_dir):
    path = labeled.save_incident_model(spark, small_dir)
    rows = labeled.rank_posts_to_label(spark, small_dir, path).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and rows
    doubt = [(abs(r["p_incident"] - 0.5), r["text"].encode()) for r in rows]
    assert doubt == sorted(doubt)


def test_model_is_replaced_only_by_a_better_one(spark, small_dir):
    registry = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/models"
    for until in (dt.datetime(2018, 2, 10), dt.datetime(2018, 3, 20)):
        current, candidate = labeled.retrain_and_promote_classifier(spark, small_dir, until, registry).collect()
        assert current["n_train"] < candidate["n_train"] and current["n_test"] == candidate["n_test"]
        assert candidate["active"] == (candidate["weighted_f1"] > current["weighted_f1"]) != current["active"]
        assert classifier.load_model(classifier.active_model_path(spark, registry)).stages


def test_archive_follows_captures_and_deletions_in_any_order(spark):
    raw = {"text": "new", "lang": "en", "user": {"id": 1, "screen_name": "a", "location": None}, "created_at": "x", "geo": None, "coordinates": None}
    values = [
        ({"id": 30, **raw}, 4),
        ({"id": 30, **raw, "text": "earlier"}, 2),
        ({"delete": {"status": {"id": 1}}}, 1),
        ({"delete": {"status": {"id": 31}}}, 1),
        ({"id": 31, **raw}, 5),
        ({"id": "32", **raw}, 5),
        ({"delete": {"status": {"id": "2"}}}, 5),
        ({"id": 2, **raw, "text": "before the archive's"}, 1),
    ]
    records = [("status_firehose", 0, i, at(1, hour), json.dumps(v).encode()) for i, (v, hour) in enumerate(values)]
    folder = archive_of(spark, statuses=STATUSES, status_messages=records)
    want = None
    for order in ([0, 1, 2, 3, 4, 5, 6, 7], [7, 4, 3, 2, 1, 0, 6, 5, 4]):
        work, feed = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
        for some in itertools.batched(order, 5):
            spark.createDataFrame([records[i] for i in some], SCHEMAS["status_messages"]).coalesce(1).write.mode("append").parquet(feed + "/in")
            got = streams.sync_status_archive(spark, folder, feed + "/in", work)
        got = {r["status_id"]: (r["deleted"], r["text"], r["captured_via"]) for r in got.collect()}
        assert want is None or got == want
        want = got
    assert want[30] == (False, "earlier", "stream") and want[31] == want[1] == (True, None, None)
    assert want[2] == (False, "before the archive's", "stream") and want[3] == (False, "accident somewhere", "stream")
    assert set(want) == {1, 2, 3, 4, 5, 6, 7, 30, 31}
