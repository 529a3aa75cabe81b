"""Near-duplicate documents by SimHash fingerprints compared in vertical bit planes.

Every document gets a 64-bit fingerprint of its word shingles. Documents whose
fingerprints differ in at most ``radius`` bits are linked, and linked documents
form groups.

Candidates come from cutting the 64 bits into ``radius + 2`` blocks: two
fingerprints within the radius agree in at least two whole blocks, so comparing
the fingerprints that share a pair of blocks finds every link. Only distinct
fingerprints are compared; copies share theirs and cost nothing. The comparison
keeps bit ``i`` of 64 fingerprints in one machine word and adds the differing
bits of all of them at once with carry-save counters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.components import connected_components
from trafficlens.llm.tables import free_name, read_documents, stage_table

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
BITS = 64
# Shingles whose bits are unpacked at once, and fingerprints compared with one block.
HASHES_AT_ONCE = 65_536
QUERIES_AT_ONCE = 256


# --- fingerprints ------------------------------------------------------------------


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of one text; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    total = len(words) - size + 1
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, total, HASHES_AT_ONCE):
        end = min(total, start + HASHES_AT_ONCE)
        runs = zip(*(words[start + i : end + i] for i in range(size)))
        hashes = np.array([digest(s, HASH_SEED) for s in map(b" ".join, runs)], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    bits = (2 * ones > total).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a column; a signed long that holds the 64 bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(found.view(np.int64))

    return of(text)


# --- links between fingerprints ------------------------------------------------------


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row ``i`` holds bit ``i`` of all values, 64 values to a word."""
    padded = np.zeros(-(-len(values) // 64) * 64, dtype="<u8")
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def within_radius(planes: np.ndarray, queries: np.ndarray, radius: int) -> np.ndarray:
    """For each query a bit mask of the stored values that differ in at most ``radius`` bits.

    ``counters[k]`` holds bit ``k`` of the distance so far, for every query and
    value; ``over`` marks those beyond the radius. The scan over the planes
    ends as soon as all are beyond it.
    """
    shape = (len(queries), planes.shape[1])
    counters = [np.zeros(shape, dtype=np.uint64) for _ in range((radius + 1).bit_length())]
    over = np.zeros(shape, dtype=np.uint64)
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    for i in range(BITS):
        wanted = np.where((queries >> np.uint64(i)) & np.uint64(1), full, np.uint64(0))
        carry = planes[i] ^ wanted[:, None]
        for counter in counters:
            carry, counter[...] = carry & counter, carry ^ counter
        reached = full
        for k, counter in enumerate(counters):
            reached = reached & (counter if (radius + 1) >> k & 1 else ~counter)
        over |= reached | carry
        if i % 8 == 7 and (over == full).all():
            break
    return ~over


def links_among(values: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that join up all values within the radius of each other, at most one less than values."""
    planes = bit_planes(values)
    group = np.arange(len(values))
    for start in range(0, len(values), QUERIES_AT_ONCE):
        masks = within_radius(planes, values[start : start + QUERIES_AT_ONCE], radius)
        near = np.unpackbits(masks.view(np.uint8), axis=1, bitorder="little")[:, : len(values)]
        for i in np.flatnonzero(near.sum(axis=1) > 1):
            met = np.unique(group[np.flatnonzero(near[i])])
            for other in met[met != group[start + i]]:
                # A group is named after one of its own members.
                yield int(values[start + i]), int(values[other])
            if len(met) > 1:
                group[np.isin(group, met)] = met[0]


def fingerprint_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``radius`` bits."""
    edges = [BITS * i // (radius + 2) for i in range(radius + 3)]

    def block(i: int) -> Column:
        width = edges[i + 1] - edges[i]
        return F.shiftrightunsigned("fingerprint", edges[i]).bitwiseAND((1 << width) - 1)

    shared = [
        F.struct(F.lit(n).alias("pair"), block(i).alias("left"), block(j).alias("right"))
        for n, (i, j) in enumerate(combinations(range(radius + 2), 2))
    ]
    keyed = (
        fingerprints.select("fingerprint")
        .distinct()
        .select(F.explode(F.array(*shared)).alias("key"), "fingerprint")
        .select(F.xxhash64("key").alias("key"), "fingerprint")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = [], []
        for batch in batches:
            keys.append(batch.column(0).to_numpy(zero_copy_only=False))
            values.append(batch.column(1).to_numpy(zero_copy_only=False))
        if not keys:
            return
        key, value = np.concatenate(keys), np.concatenate(values).view(np.uint64)
        cuts = np.flatnonzero(np.diff(key)) + 1
        starts, ends = np.r_[0, cuts], np.r_[cuts, len(key)]
        many = ends - starts > 1
        runs = (links_among(value[start:end], radius) for start, end in zip(starts[many], ends[many]))
        found = np.array([link for run in runs for link in run], dtype=np.uint64).reshape(-1, 2).T
        a, b = np.ascontiguousarray(found).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long")


# --- documents -----------------------------------------------------------------------


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: its id, fingerprint and group.

    A group is named after the smallest id in it. A null or empty text has
    fingerprint 0. Repeated rows stay repeated. A null id takes part like any
    other but never names a group, unless all ids of the group are null. Other
    columns are ignored. An empty table gives an empty result.
    """
    marked = stage_table(
        documents.select(
            documents[id_column].alias("doc_id"),
            fingerprint(documents[text_column], shingle_words).alias("fingerprint"),
        ),
        "fingerprints",
    )
    return _with_groups(marked, radius)


def _with_groups(marked: DataFrame, radius: int) -> DataFrame:
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    joined = connected_components(fingerprint_links(distinct, radius))
    labelled = distinct.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    names = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = labelled.join(names, "component").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint")


def keep_one_per_group(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """The rows of ``documents`` without near duplicates; of each group the smallest id stays.

    ``documents`` must be a table on disk, so that its rows keep their order
    while they are read twice. All columns stay as they are.
    """
    row = free_name(documents, "row_number")
    numbered = documents.withColumn(row, F.monotonically_increasing_id())
    marked = stage_table(
        numbered.select(
            F.struct(numbered["doc_id"].isNull().alias("unnamed"), numbered["doc_id"], F.col(row).alias("row")).alias(
                "doc_id"
            ),
            fingerprint(numbered["text"], shingle_words).alias("fingerprint"),
        ),
        "fingerprints",
    )
    groups = _with_groups(marked, radius)
    extra = groups.where("doc_id.row <> component_id.row").select(F.col("doc_id.row").alias(row))
    return numbered.join(extra, row, "left_anti").select(*documents.columns)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the corpus."""
    groups = group_near_duplicates(read_documents(spark, data_dir))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
