"""Broker records: decoding, validation and field profiling.

Records carry a binary UTF-8 JSON ``value``. All parsing is done with
``from_json`` on declared schemas (never per-batch schema inference), so the
same expressions serve batch tables and streaming micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.session import write_new_table
from trafficlens.sources.tables import POINT

POST_MESSAGE = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("geo", POINT),
        T.StructField("coordinates", POINT),
    ]
)

POST_MESSAGE_V1 = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("created_at", T.StringType()),
    ]
)

RAW_STATUS = T.StructType(
    [
        T.StructField("created_at", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField(
            "user",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("screen_name", T.StringType()),
                    T.StructField("location", T.StringType()),
                ]
            ),
        ),
        T.StructField("geo", POINT),
        T.StructField("coordinates", POINT),
    ]
)

# A JSON object read as map<string, variant>: a missing key is absent from the
# map, a JSON null is a variant null, nested objects stay variants.
_OBJECT = "map<string,variant>"

# Reasons are checked in this order; the first failing check is reported.
REJECT_CHECKS = [
    "malformed",
    "missing:text",
    "null:text",
    "missing:user",
    "null:user",
    "missing:user.location",
    "missing:created_at",
    "missing:geo",
    "missing:coordinates",
]


def utf8_text(value: Column) -> Column:
    """The value as text; invalid UTF-8 bytes become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def ascii_text(value: Column) -> Column:
    """The value as text with every non-ASCII character (and invalid byte) deleted.

    ``\\uXXXX`` escapes are plain ASCII here, so the characters they encode
    survive the JSON parse.
    """
    return F.regexp_replace(utf8_text(value), r"[^\x00-\x7F]", "")


def as_object(json_text: Column, kind: str = _OBJECT) -> Column:
    """A JSON object as map<string, variant> (or another ``kind``); null when the text is not one.

    The parser stops after the first value. So the text is read as an element of
    an array whose next element is the text's hash: anything else after the
    object takes the place of the hash or breaks the array. Objects that repeat a
    key are read with the session settings of ``use_utc`` only.
    """
    mark = F.xxhash64(json_text)
    both = F.try_parse_json(F.concat(F.lit("["), json_text, F.lit(","), mark.cast("string"), F.lit("]")))
    is_object = F.try_variant_get(both, "$[0]", _OBJECT).isNotNull() if kind != _OBJECT else F.lit(True)
    return F.when((F.try_variant_get(both, "$[1]", "bigint") == mark) & is_object, F.try_variant_get(both, "$[0]", kind))


def variant_object(v: Column) -> Column:
    """A variant holding an object as map<string, variant>; null otherwise."""
    return F.try_variant_get(v, "$", _OBJECT)


def decode_posts(records: DataFrame, schema: T.StructType = POST_MESSAGE, object_flag: bool = False) -> DataFrame:
    """Decode cleaned-post records into typed columns (detector decoding).

    Non-ASCII characters and invalid bytes are dropped before parsing; a value
    that is not a JSON object gives nulls in every field. With
    ``object_flag`` an ``is_object`` column tells those records apart.
    """
    out = records.withColumn("_text", ascii_text(F.col("value"))).withColumn(
        "_is_object", as_object(F.col("_text")).isNotNull()
    )
    out = out.withColumn("_msg", F.when(F.col("_is_object"), F.from_json(F.col("_text"), schema)))
    flag = [F.col("_is_object").alias("is_object")] if object_flag else []
    return out.select(
        *[c for c in records.columns if c != "value"], *[F.col(f"_msg.{f.name}").alias(f.name) for f in schema], *flag
    )


def _has(m: Column, key: str) -> Column:
    return F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False))


def reject_reason(value: Column) -> Column:
    """The first failing check of a raw status, or null when it is valid."""
    m = as_object(utf8_text(value))
    user = variant_object(F.element_at(m, F.lit("user")))
    return (
        F.when(m.isNull(), "malformed")
        .when(~_has(m, "text"), "missing:text")
        .when(F.is_variant_null(F.element_at(m, F.lit("text"))), "null:text")
        .when(~_has(m, "user"), "missing:user")
        .when(F.is_variant_null(F.element_at(m, F.lit("user"))), "null:user")
        .when(~_has(user, "location"), "missing:user.location")
        .when(~_has(m, "created_at"), "missing:created_at")
        .when(~_has(m, "geo"), "missing:geo")
        .when(~_has(m, "coordinates"), "missing:coordinates")
    )


def validate_statuses(records: DataFrame) -> DataFrame:
    """Add ``reject_reason`` and ``valid`` to firehose records."""
    return records.withColumn("reject_reason", reject_reason(F.col("value"))).withColumn(
        "valid", F.col("reject_reason").isNull()
    )


def parse_status(records: DataFrame) -> DataFrame:
    """Typed firehose status fields (``status``) next to the record columns."""
    return records.withColumn("status", F.from_json(utf8_text(F.col("value")), RAW_STATUS))


def field_paths(records: DataFrame, key_cols: list[str]) -> DataFrame:
    """(key_cols..., field_path, non_null) for every field of every JSON object.

    Nested objects are walked level by level (not inside arrays); each level
    is one ``explode`` over the previous level's object-valued fields. Records
    that are not JSON objects yield one ``_corrupt_record`` path. A path that a
    record holds twice (a key ``a.b`` beside a key ``b`` inside ``a``) counts once.
    """
    # Parsed once; each level starts from the objects that the one above has stored.
    objects = write_new_table(records.select(*key_cols, as_object(utf8_text(F.col("value"))).alias("_m")), "objects")
    corrupt = objects.filter(F.col("_m").isNull()).select(
        *key_cols, F.lit("_corrupt_record").alias("field_path"), F.lit(True).alias("non_null")
    )
    level = objects.filter(F.col("_m").isNotNull()).select(
        *key_cols, F.lit(None).cast("string").alias("_prefix"), "_m"
    )
    parts = [corrupt]
    while True:
        fields = level.select(*key_cols, "_prefix", F.explode("_m").alias("_k", "_v")).select(
            *key_cols,
            F.concat_ws(".", "_prefix", "_k").alias("field_path"),
            "_v",
        )
        parts.append(fields.select(*key_cols, "field_path", (~F.is_variant_null(F.col("_v"))).alias("non_null")))
        nested = fields.select(*key_cols, F.col("field_path").alias("_prefix"), variant_object(F.col("_v")).alias("_m"))
        nested = write_new_table(nested.filter(F.col("_m").isNotNull()), "objects")
        # Stop at the first level without nested objects (at most the JSON depth).
        if nested.isEmpty():
            break
        level = nested
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy(*key_cols, "field_path").agg(F.max("non_null").alias("non_null"))
