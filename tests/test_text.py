import re
import string

from pyspark.sql import functions as F

from trafficlens.functions.text import (
    CLEAN_PATTERN,
    clean_text_joined,
    clean_text_spaced,
    keyword_tokens,
    regex_tokens,
    remove_stop_words,
    whitespace_tokens,
)
from trafficlens.functions.timestamps import parse_service_time

CLEANING = [
    ("RT @nyc_dot: Crash on I-278! https://t.co/Ab1 #traffic", "dot Crash on I 278 traffic", "dot Crash on I278 traffic"),
    ("stop-and-go\ndon't", "stop and go don t", "stopandgodont"),
    ("café RT now", "caf RT now", "caf RT now"),
    ("A &amp; B", "A amp B", "A amp B"),
    ("see:http://x.y/z ok", "see ok", "see ok"),
    ("@a @b", "", ""),
    ("33 1/2 W 42nd St.", "33 1 2 W 42nd St", "33 12 W 42nd St"),
    ("\ta\tb\t", "a b", "a b"),
    (None, None, None),
]


def test_cleaning_golden(spark):
    df = spark.createDataFrame([(c[0],) for c in CLEANING], "t string")
    got = df.select(clean_text_spaced(F.col("t")).alias("s"), clean_text_joined(F.col("t")).alias("j")).collect()
    assert [(r.s, r.j) for r in got] == [(c[1], c[2]) for c in CLEANING]


def test_tokens_golden(spark):
    texts = ["Hi I heard about Spark /fjhgj/ :p", "I wish Java could use case classes", "Logistic,regression,models,are,neat"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    out = df.select(
        "id",
        F.size(whitespace_tokens(F.col("t"))).alias("ws"),
        regex_tokens(F.col("t")).alias("tokens"),
    )
    out = remove_stop_words(out, "tokens", "filtered").orderBy("id").collect()
    assert [r.ws for r in out] == [7, 7, 1]
    assert out[0].tokens == ["hi", "i", "heard", "about", "spark", "fjhgj", "p"]
    assert [len(r.tokens) for r in out] == [7, 7, 5]
    assert out[0].filtered == ["hi", "heard", "spark", "fjhgj", "p"]
    assert out[1].filtered == ["wish", "java", "use", "case", "classes"]
    assert out[2].filtered == ["logistic", "regression", "models", "neat"]


def test_whitespace_tokens_edges(spark):
    df = spark.createDataFrame([("",), ("  ",), (" a  b ",), (None,)], "t string")
    got = [r.w for r in df.select(whitespace_tokens(F.col("t")).alias("w")).collect()]
    assert got == [[""], [], ["", "a", "", "b"], [""]]


def test_keyword_tokens_keep_hashtags(spark):
    df = spark.createDataFrame([("Crash #NYC on 5th_Ave!",)], "t string")
    assert df.select(keyword_tokens(F.col("t")).alias("k")).first().k == ["crash", "#nyc", "on", "5th_ave"]


def test_service_time(spark):
    rows = [
        ("Mon May 07 05:00:00 +0000 2018", "2018-05-07 05:00:00"),
        ("Mon May 7 05:00:00 +0000 2018", "2018-05-07 05:00:00"),
        ("Mon May 07 05:00:00 +0200 2018", "2018-05-07 03:00:00"),
        ("Mon Apr 30 04:29:09 -0400 2018", "2018-04-30 08:29:09"),
        ("junk", None),
        ("2018-04-12T18:49:32Z", None),
        ("Mon Feb 30 05:00:00 +0000 2018", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "c string")
    got = df.select(F.date_format(parse_service_time(F.col("c")), "yyyy-MM-dd HH:mm:ss").alias("t")).collect()
    assert [r.t for r in got] == [r[1] for r in rows]


def test_cleaning_lists_the_characters_it_keeps():
    kept = [c for c in map(chr, range(0x250)) if not re.fullmatch(CLEAN_PATTERN, c)]
    assert kept == sorted(" \t" + string.digits + string.ascii_letters)
    # With ranges in the pattern, cleaning takes ten times as long.
    assert not re.search(r"\w-\w", CLEAN_PATTERN)
