"""Schemas found from JSON records, and the tables loaded with them. All records are made up."""

import json
import tempfile

from trafficlens.plans import messages
from trafficlens.sources.tables import STATUS_MESSAGES


def test_types_of_mixed_and_nested_records(spark):
    values = [
        '{"a": 1, "n": null, "mixed": 1, "o": {"x": 1, "deep": {"y": true}}, "l": [1, 2.5], "big": 1, "A": "upper"}',
        '{"a": 2, "n": null, "mixed": "s", "o": {"x": 9223372036854775808}, "l": [], "big": 1e3, "ls": [{"k": "v"}, {"k": null, "m": 1}, null]}',
        '{"mixed": {"hidden": 1}, "o": null, "e": {}, "el": [], "ll": [[1], [2, 3]], "twice": 1, "twice": "last"}',
        "[1, 2]", "not json", '{"a": 3} x', "",
    ]
    import datetime as dt

    rows = [("posts", 0, i, dt.datetime(2018, 5, 1), v.encode()) for i, v in enumerate(values)]
    rows += [rows[0], ("other/1", 0, 0, dt.datetime(2018, 5, 1), b'{"a": "\xff"}')]
    folder, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    spark.createDataFrame(rows, STATUS_MESSAGES).write.parquet(f"{folder}/status_messages.parquet")
    got = messages.load_messages_inferred_schema(spark, folder, f"{out}/topics").collect()
    found = {r["path"]: (r["data_type"], r["n_values"]) for r in got if r["topic"] == "posts"}
    assert found == {
        "a": ("bigint", 2), "A": ("string", 1), "n": ("string", 0), "mixed": ("string", 3), "big": ("double", 2),
        "o": ("struct", 2), "o.x": ("double", 2), "o.deep": ("struct", 1), "o.deep.y": ("boolean", 1),
        "l": ("array", 2), "l[]": ("double", 2), "ls": ("array", 1), "ls[]": ("struct", 2), "ls[].k": ("string", 1), "ls[].m": ("bigint", 1),
        "e": ("struct", 1), "el": ("array", 1), "ll": ("array", 1), "ll[]": ("array", 2), "ll[][]": ("bigint", 3), "twice": ("string", 1),
    }
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        table = spark.read.parquet(f"{out}/topics/posts")
        loaded = sorted((json.loads(r) for r in table.toJSON().collect()), key=lambda r: r.get("a", 9))
    finally:
        spark.conf.unset("spark.sql.caseSensitive")
    assert loaded == [
        {"a": 1, "mixed": "1", "o": {"x": 1.0, "deep": {"y": True}}, "l": [1.0, 2.5], "big": 1.0, "A": "upper"},
        {"a": 2, "mixed": "s", "o": {"x": 9223372036854775808.0}, "l": [], "big": 1000.0, "ls": [{"k": "v"}, {"m": 1}, None]},
        {"mixed": '{"hidden":1}', "e": "{}", "el": [], "ll": [[1], [2, 3]], "twice": "last"},
    ]
    assert spark.read.parquet(f"{out}/topics/quarantine").count() == 4
