"""Decoding, validation and profiling of broker records, on made-up records."""

from pyspark.sql import functions as F

from trafficlens.sources.messages import decode_posts, field_paths, validate_statuses


def _records(spark, values):
    rows = [(0, n, value) for n, value in enumerate(values)]
    table = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, value string")
    return table.withColumn("value", F.col("value").cast("binary"))


def test_only_whole_json_objects_decode(spark):
    values = [
        '{"text":"a"}',
        ' {"text":"a"}\n',
        '{"text":"a"} junk',
        '{"text":"a"},{"text":"b"}',
        '{"text":"a"}] junk',
        '{"text":"a"},1] junk',
        '[{"text":"a"}]',
        "7",
        "",
        None,
    ]
    rows = decode_posts(_records(spark, values), object_flag=True).orderBy("kafka_offset").collect()
    assert [r.is_object for r in rows] == [True, True] + [False] * 8
    assert [r.text for r in rows] == ["a", "a"] + [None] * 8


def test_first_failing_check_is_the_reason(spark):
    rest = '"created_at":null,"geo":null,"coordinates":null'
    cases = {
        '{"text":"a","user":{"location":null},%s}' % rest: None,
        '{"text":"a"': "malformed",
        '{"text":"a","user":{"location":null},%s} junk' % rest: "malformed",
        '{"limit":{"track":3}}': "missing:text",
        '{"text":null}': "null:text",
        '{"text":"a"}': "missing:user",
        '{"text":"a","user":null}': "null:user",
        '{"text":"a","user":{"id":1}}': "missing:user.location",
        '{"text":"a","user":{"location":"x"}}': "missing:created_at",
        '{"text":"a","user":{"location":"x"},"created_at":"x"}': "missing:geo",
        '{"text":"a","user":{"location":"x"},"created_at":"x","geo":null}': "missing:coordinates",
    }
    rows = validate_statuses(_records(spark, list(cases))).orderBy("kafka_offset").collect()
    assert [r.reject_reason for r in rows] == list(cases.values())
    assert [r.valid for r in rows] == [reason is None for reason in cases.values()]


def test_a_record_holds_a_path_once(spark):
    values = ['{"a.b":null,"a":{"b":1,"c":[{"d":1}]}}', '{"a":null,"A":1}', "no object"]
    rows = field_paths(_records(spark, values), ["kafka_offset"]).collect()
    assert sorted((r.kafka_offset, r.field_path, r.non_null) for r in rows) == [
        (0, "a", True),
        (0, "a.b", True),
        (0, "a.c", True),
        (1, "A", True),
        (1, "a", False),
        (2, "_corrupt_record", True),
    ]
