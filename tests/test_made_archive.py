"""Queries over a small archive whose results are worked out by hand. All posts, names and places are made up."""

import datetime as dt
import json
import math
import tempfile

import pytest

from trafficlens.plans import archive, corpus, messages
from trafficlens.sources.tables import SCHEMAS

DAY1, DAY2 = dt.date(2018, 5, 1), dt.date(2018, 5, 2)
ALERTS = archive.FOLLOWED_USER_IDS[0]


def at(day, hour, minute=0):
    return dt.datetime(2018, 5, day, hour, minute)


def posted(day, hour, minute=0):
    return at(day, hour, minute).strftime("%a %b %d %H:%M:%S +0000 %Y")


def status(i, created, text, lang="en", user=None, point=None, via="stream", received=None):
    geo = ("Point", list(point)) if point else None
    return (i, created, text, lang, user, geo, None, None, via, received or at(3, 0))


GAZETTEER = [
    (1, "w 42nd st", "West 42nd Street", "North", 1, 41_000_000, -73_000_000),
    (2, "W 42nd St", "West 42nd Street", "South", 2, 41_500_000, -73_500_000),
    (3, "broadway ", "Broadway", "South", None, 41_200_000, -73_100_000),
    (4, "elm ave", "Elm Street", "North", 1, 41_300_000, -73_300_000),
]
ANN, BEN, OFFICIAL = (7, "ann", "Here"), (8, "ben", None), (ALERTS, "alerts", "")
STATUSES = [
    status(1, posted(1, 10, 5), "Accident on West 42nd Street traffic nyc", user=ANN, point=(41.0, -73.0), received=at(1, 10, 6)),
    # The same status, captured again with another language.
    status(1, posted(1, 10, 5), "Accident on West 42nd Street traffic nyc", "fr", ANN, via="search", received=at(2, 10, 5)),
    status(2, posted(1, 10, 40), "accident near Broadway", user=ANN, received=at(1, 10, 40)),
    status(3, posted(1, 23, 10), "accident somewhere", user=BEN, received=at(1, 23, 9)),
    status(4, posted(2, 1), "lovely sunset", "es", received=at(2, 4)),
    status(5, "no time", "accident on Elm Ave #traffic #NYC", user=BEN, point=(0.0, 0.0)),
    status(6, posted(2, 2), None, None),
    status(7, posted(2, 9), "disabled car, delays on W 42 St", user=OFFICIAL, point=(41.001, -73.0), received=at(2, 9)),
]
LABELED = [(i, at(1, 0), "accident accident road", 1) for i in range(1, 7)] + [(10, at(1, 0), "road rare", 0), (11, None, None, 0)]
LABELED += [LABELED[0]]
BATCHES = [
    (1, 0, 1, at(1, 0), None, 9, None),
    (1, 0, 2, at(1, 1), at(1, 1) + dt.timedelta(microseconds=1_000_000), 5, at(1, 1) + dt.timedelta(microseconds=1_500)),
    (1, 0, 2, at(1, 1), at(1, 1) + dt.timedelta(microseconds=1_000_000), 5, at(1, 1) + dt.timedelta(microseconds=1_500)),
    (1, 0, 3, at(1, 2), None, None, None),
    (1, 1, 1, at(1, 3), at(1, 3) + dt.timedelta(microseconds=1_000_001), 0, None),
    (2, 0, 1, at(1, 4), None, None, None),
    (2, 1, 1, at(1, 4), at(1, 5), 1, at(1, 5) + dt.timedelta(microseconds=100)),
]


def record(topic, offset, value, hour=8):
    return (topic, 0, offset, at(1, hour), value if isinstance(value, bytes) else json.dumps(value).encode())


RAW = {"text": "x", "user": {"location": None}, "created_at": "", "geo": None, "coordinates": None}
MESSAGES = [
    record("traffic_posts", 0, {"text": "accident near Broadway", "created_at": posted(1, 8)}),
    record("traffic_posts", 1, {"text": "accident on Broadway", "created_at": posted(1, 8, 59)}),
    record("traffic_posts", 1, {"text": "accident on Broadway", "created_at": posted(1, 8, 59)}),
    record("traffic_posts", 2, {"text": "accident somewhere", "created_at": posted(1, 8)}),
    record("traffic_posts", 3, {"text": "accident on Elm Ave", "created_at": None}),
    record("traffic_posts_v1", 0, {"text": "a", "location": "None", "created_at": "soon"}),
    record("traffic_posts_v1", 1, {"text": "b", "location": "Here"}),
    record("traffic_posts_v1", 2, b"[1]"),
    record("status_firehose", 0, RAW),
    record("status_firehose", 1, {k: v for k, v in RAW.items() if k != "geo"}),
    record("status_firehose", 2, {"limit": 1}, 9),
    record("status_firehose", 3, {"limit": 2}, 9),
    record("status_firehose", 3, {"limit": 2}, 9),
    record("status_firehose", 4, b'{"text": "a", "text": '),
    record("status_firehose", 5, b'{"text": null, "text": "b", "user": {"location": 1, "location": 2}, "created_at": 1, "geo": 1, "coordinates": 1}'),
]


@pytest.fixture(scope="module")
def made(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {"statuses": STATUSES, "gazetteer": GAZETTEER, "labeled_posts": LABELED, "detector_batches": BATCHES, "status_messages": MESSAGES}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_most_frequent_terms(spark, made):
    got = [tuple(r) for r in archive.approx_top_terms(spark, made, 3).collect()]
    assert got == [("accident", 4), ("nyc", 2), ("traffic", 2)]


def test_older_messages(spark, made):
    got = {r["status_id"]: json.loads(r["message"]) for r in archive.publish_v1_messages(spark, made).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 7}
    assert got[1] == {"text": "Accident on West 42nd Street traffic nyc", "location": "Here", "created_at": posted(1, 10, 5)}
    assert got[4] == {"text": "lovely sunset", "location": None, "created_at": posted(2, 1)}


def test_corpus_refresh_for_any_cut_points(spark, made):
    """A later capture that matches the search, where the first one does not, never gets into the corpus."""
    rows = STATUSES + [
        status(20, posted(1, 1), "traffic nyc", "es", received=at(1, 1)),
        status(20, posted(1, 1), "traffic nyc", "en", via="search", received=at(1, 15)),
        status(21, posted(1, 1), "nyc traffic!", "en", received=at(1, 15)),
    ]
    statuses = spark.createDataFrame(rows, SCHEMAS["statuses"])
    for cuts in ([], [at(1, 1)], [at(1, 10, 6), at(1, 15), at(2, 12)]):
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/corpus"
        for cut in [*cuts, at(9, 0)]:
            got = corpus.refresh_corpus(spark, statuses.where(statuses["received_at"] <= cut), path)
        assert {(r["status_id"], r["text"]) for r in got.collect()} == {
            (1, "Accident on West 42nd Street traffic nyc"),
            (5, "accident on Elm Ave traffic NYC"),
            (21, "nyc traffic"),
        }
    assert {r["status_id"] for r in corpus.refresh_traffic_corpus(spark, made).collect()} == {1, 5}


def test_search_takes_a_start_time(spark, made):
    assert {r["status_id"] for r in archive.keyword_search_posts(spark, made, "accident").collect()} == {1, 2, 3, 5}
    assert {r["status_id"] for r in archive.keyword_search_posts(spark, made, "accident", since=at(1, 10, 40)).collect()} == {2, 3}


def test_tracked_phrases_are_arguments(spark, made):
    phrases = [["accident", "nyc"], ["traffic", "nyc"], ["#traffic", "#nyc"], ["broadway", "accident"], ["sunset", "lovely"]]
    got = {tuple(r) for r in archive.tracked_phrase_yield(spark, made, phrases).collect()}
    assert got == {
        ("accident nyc", 2, 0, 2),
        ("traffic nyc", 2, 0, 2),
        ("#traffic #nyc", 1, 0, 1),
        ("broadway accident", 1, 1, 1),
        ("sunset lovely", 0, 0, 0),
    }
    followed = archive.track_follow_filter(spark, made, [["sunset", "lovely"]], [8], ["es", "en"])
    assert {tuple(r) for r in followed.collect()} == {(3, False, True), (4, True, False), (5, False, True)}


def test_objects_that_repeat_a_key_are_objects(spark, made):
    got = {r["kafka_offset"]: r["reject_reason"] for r in messages.validate_raw_statuses(spark, made).collect()}
    assert got == {0: None, 1: "missing:geo", 2: "missing:text", 3: "missing:text", 4: "malformed", 5: None}
