"""Find the schema of JSON records from the records themselves.

Every record is parsed once, to a variant. The fields are then counted level by
level: a level's objects and arrays are opened, the kinds of value on each path
are counted, and only paths with one kind of nested value lead to the next level.
What reaches the driver is the schema, never a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.session import write_new_table

_SIMPLE = {"boolean": T.BooleanType(), "string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType()}


def value_kind(v: Column) -> Column:
    """'boolean', 'string', 'struct', 'array', 'bigint' or 'double'; null for a JSON null."""
    name = F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0)
    kinds = {"OBJECT": "struct", "ARRAY": "array", "BOOLEAN": "boolean", "STRING": "string", "BIGINT": "bigint"}
    out = F.when(name == "VOID", None)
    for found, kind in kinds.items():
        out = out.when(name == found, kind)
    return out.otherwise("double")


def common_kind(kinds: Column) -> Column:
    """The kind that covers all values of a path; 'string' for none and for mixed ones."""
    numbers = F.size(F.array_except(kinds, F.array(F.lit("bigint"), F.lit("double")))) == 0
    return F.when(F.size(kinds) == 1, F.get(kinds, 0)).when((F.size(kinds) > 1) & numbers, "double").otherwise("string")


def infer_fields(objects: DataFrame, by: list[str], value: str = "value") -> DataFrame:
    """Kind and number of non-null values of every path in a column of variant objects, for each ``by``.

    Returns ``by``, ``steps``, ``path``, ``data_type`` and ``n_values``. Steps are
    the keys that lead to a value, with null for the elements of an array; the path
    joins them with '.', and '[]' stands for elements.
    """
    start = F.array().cast("array<string>").alias("steps"), F.lit(None).cast("string").alias("path")
    level, found = write_new_table(objects.select(*by, *start, F.col(value).alias("v")), "objects"), []
    while True:
        members = level.select(*by, "steps", "path", F.explode(F.try_variant_get("v", "$", "map<string,variant>")).alias("key", "v"))
        elements = level.select(*by, "steps", "path", F.explode(F.try_variant_get("v", "$", "array<variant>")).alias("v"))
        fields = members.select(*by, F.array_append("steps", F.col("key")).alias("steps"), F.concat_ws(".", "path", "key").alias("path"), "v").unionByName(
            elements.select(*by, F.array_append("steps", F.lit(None)).alias("steps"), F.concat("path", F.lit("[]")).alias("path"), "v")
        )
        fields = fields.withColumn("kind", value_kind(F.col("v")))
        kinds = fields.groupBy(*by, "steps", "path", "kind").agg(F.count("kind").alias("n"))
        types = kinds.groupBy(*by, "steps", "path").agg(common_kind(F.collect_set("kind")).alias("data_type"), F.sum("n").alias("n_values"))
        types = write_new_table(types, "field-types")
        found.append(types)
        nested = types.where("data_type in ('struct', 'array')").select(*by, "steps", "path")
        if nested.isEmpty():
            break
        inner = fields.where("kind in ('struct', 'array')").join(nested.select(*by, "path").distinct(), [*by, "path"], "left_semi")
        level = write_new_table(inner.select(*by, "steps", "path", "v"), "objects")
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def struct_of(fields: list[T.Row]) -> T.StructType:
    """The record type that rows with ``steps`` and ``data_type`` describe, keys in order.

    Objects that are always empty become strings, as a table cannot hold them.
    """
    below: dict[tuple, list] = {}
    for row in fields:
        below.setdefault(tuple(row["steps"][:-1]), []).append(row)

    def type_of(row: T.Row) -> T.DataType:
        inside = below.get(tuple(row["steps"]), [])
        if row["data_type"] == "array":
            return T.ArrayType(type_of(inside[0]) if inside else T.StringType())
        if row["data_type"] == "struct":
            return struct(inside) if inside else T.StringType()
        return _SIMPLE[row["data_type"]]

    def struct(rows: list[T.Row]) -> T.StructType:
        return T.StructType([T.StructField(r["steps"][-1], type_of(r)) for r in sorted(rows, key=lambda r: r["steps"][-1])])

    return struct(below.get((), []))
