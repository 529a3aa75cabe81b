"""Remove long passages that occur more than once in a corpus, with sorted suffixes.

A passage of ``length`` bytes that starts at two places is removed at both. To
find such places without sorting every suffix, each text keeps the suffixes that
start at its anchors: of every ``WINDOW`` neighbouring places the one whose next
eight bytes have the smallest hash. Equal passages have their anchors at equal
places, so their anchored suffixes agree in at least ``length - WINDOW + 1`` bytes
and stand side by side in the sorted order.

The index is a family of tables of these suffixes, each kept as a hash of its
bytes. A new batch becomes a table and is merged with those that are not much
larger, so their number grows with the logarithm of the batches and a suffix is
rewritten as rarely. Repeats are looked up over all tables at the end. Suffixes whose surroundings differ only show that passages may be equal.
Neighbouring passages have most of their bytes in common, so these shared parts are
compared first, and only where they repeat the passages themselves, by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.tables import ScratchTables, free_name, read_documents, stage_table

PASSAGE_BYTES = 200
# Places that share an anchor, as a share of the passage length.
WINDOW_SHARE = 0.75
BATCHES = 2
# Neighbouring passages that are first compared by the bytes they share, as a share of the passage length.
GROUP_SHARE = 0.08
# Low bits of the anchor order that hold the place; longer texts are cut into pieces that overlap.
PLACE_BITS = 28
PIECE_BYTES = 1 << 22
ROWS_PER_BATCH = 1 << 16


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchored places of a text, each with the first and last passage start it stands for."""
    window = max(1, min(int(length * WINDOW_SHARE), length - 8))
    starts = len(data) - length + 1
    if starts <= 0:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none
    x = np.frombuffer(data, dtype=np.uint8).astype(np.uint64)
    for step in (1, 2, 4):
        x = x[:-step] | x[step:] << np.uint64(8 * step)
    x = x[: starts + window - 1]
    x *= np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x &= np.uint64(~((1 << PLACE_BITS) - 1) & (2**64 - 1))
    x |= np.arange(len(x), dtype=np.uint64)
    # Smallest value of each window: from the end of one block and the start of the next.
    blocks = -(-len(x) // window)
    padded = np.full(blocks * window, np.uint64(2**64 - 1))
    padded[: len(x)] = x
    padded = padded.reshape(blocks, window)
    ahead = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(padded, axis=1).ravel()
    least = np.minimum(ahead[:starts], behind[window - 1 : window - 1 + starts])
    place = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    first = np.r_[0, np.flatnonzero(np.diff(place)) + 1]
    return place[first], first, np.r_[first[1:], starts] - 1


def anchored_suffixes(texts: DataFrame, length: int) -> DataFrame:
    """``texts (row, text)`` -> one row per anchor.

    ``suffix`` orders the suffixes: their first two bytes, then a hash of the part
    that equal passages must share. ``around`` is a hash of all passages that
    the anchor stands for, and ``first`` and ``last`` are their starts.
    """
    shared = length - max(1, min(int(length * WINDOW_SHARE), length - 8)) + 1
    digest = xxhash.xxh3_64_intdigest

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            suffix, around, rows, firsts, lasts, places = [], [], [], [], [], []
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = text.as_py().encode("utf-8", "replace")
                for begin in range(0, max(1, len(data) - length + 1), PIECE_BYTES):
                    piece = data[begin : begin + PIECE_BYTES + length - 1]
                    place, first, last = anchors(piece, length)
                    for p, a, b in zip(place.tolist(), first.tolist(), last.tolist()):
                        suffix.append(piece[p] << 56 | piece[p + 1] << 48 | digest(piece[p : p + shared]) >> 16)
                        around.append(digest(piece[a : b + length], seed=p - a))
                    rows.append(np.full(len(place), row))
                    firsts.append(first + begin)
                    lasts.append(last + begin)
                    places.append(place + begin)
            if suffix:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.array(suffix, dtype=np.uint64).view(np.int64)),
                        pa.array(np.array(around, dtype=np.uint64).view(np.int64)),
                        pa.array(np.concatenate(rows).astype(np.int64)),
                        pa.array(np.concatenate(firsts).astype(np.int32)),
                        pa.array(np.concatenate(lasts).astype(np.int32)),
                        pa.array(np.concatenate(places).astype(np.int32)),
                    ],
                    names=["suffix", "around", "row", "first", "last", "place"],
                )

    return texts.mapInArrow(build, "suffix long, around long, row long, first int, last int, place int")


def shared_parts(texts: DataFrame, ranges: DataFrame, length: int, group: int) -> DataFrame:
    """Hashes of the bytes that up to ``group`` neighbouring passages have in common.

    ``ranges (row, first, last, place)`` are passage starts with their anchor.
    Groups are counted from the anchor, so equal passages fall into equal groups
    and a part that occurs once rules out its whole group. With one passage to a
    group the part is the passage. Returns ``(part, row, first, last, place)``.
    """
    digest = xxhash.xxh3_64_intdigest
    names = ["part", "row", "first", "last", "place"]

    def table(parts: list[int], others: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
        numbers = np.array(others, dtype=np.int64).T
        columns = [pa.array(np.array(parts, dtype=np.uint64).view(np.int64)), pa.array(numbers[0])]
        return pa.RecordBatch.from_arrays([*columns, *(pa.array(n.astype(np.int32)) for n in numbers[1:])], names=names)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[int] = []
        others: list[tuple[int, int, int, int]] = []
        for batch in batches:
            for row, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                data = text.as_py().encode("utf-8", "replace")
                for span in spans.as_py():
                    first, last, place = span["first"], span["last"], span["place"]
                    for end in range(place - (place - last) // group * group, first - 1, -group):
                        begin = end - group + 1
                        parts.append(digest(data[end : begin + length]))
                        others.append((row, max(begin, first), min(end, last), place))
                if len(parts) >= ROWS_PER_BATCH:
                    yield table(parts, others)
                    parts, others = [], []
        if parts:
            yield table(parts, others)

    spans = ranges.groupBy("row").agg(F.collect_list(F.struct("first", "last", "place")).alias("spans"))
    asked = texts.join(spans, "row").select("row", "text", "spans")
    return asked.mapInArrow(build, "part long, row long, first int, last int, place int")


def _repeated(parts: DataFrame) -> DataFrame:
    """The ranges whose part occurs more than once."""
    twice = parts.groupBy("part").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("part")
    return parts.join(twice, "part").drop("part")


@dataclass
class SuffixIndex:
    """Sorted suffix tables ``(suffix, around, n, witness)`` of growing size.

    ``n`` counts equal surroundings and ``witness`` stands for one place that has them.
    """

    scratch: ScratchTables
    levels: list[tuple[int, DataFrame]] = field(default_factory=list)

    def add(self, suffixes: DataFrame) -> None:
        """Sort a batch and merge it with the tables that are no larger, one after the other."""
        witness = F.xxhash64("row", "first")
        table = suffixes.groupBy("suffix", "around").agg(F.count(F.lit(1)).alias("n"), F.min(witness).alias("witness"))
        table = self.scratch.stage(table.sortWithinPartitions("suffix"), "suffixes")
        size = table.count()
        while self.levels and self.levels[-1][0] <= 2 * size:
            _, other = self.levels.pop()
            merged = self.scratch.stage(_merged(table, other).sortWithinPartitions("suffix"), "suffixes")
            self.scratch.drop(table, other)
            table = merged
            size = table.count()
        self.levels.append((size, table))

    def repeated(self) -> DataFrame:
        """Suffixes that occur more than once over all tables, with how many surroundings they have."""
        table = self.levels[0][1]
        for _, other in self.levels[1:]:
            table = _merged(table, other)
        totals = table.groupBy("suffix").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"))
        return table.join(totals.where("total > 1").drop("total"), "suffix")


def _merged(a: DataFrame, b: DataFrame) -> DataFrame:
    both = a.unionByName(b).groupBy("suffix", "around")
    return both.agg(F.sum("n").alias("n"), F.min("witness").alias("witness"))


def repeated_passages(texts: DataFrame, length: int = PASSAGE_BYTES, batches: int = BATCHES) -> DataFrame:
    """``(row, starts)``: runs ``(first, last)`` of places where a repeated passage starts.

    ``texts`` holds ``row`` (unique) and ``text`` (not null).
    """
    scratch = ScratchTables()
    batch_of = F.pmod(F.xxhash64("row"), F.lit(batches)).cast("int")
    suffixes = scratch.stage(anchored_suffixes(texts, length).withColumn("batch", batch_of), "anchors")
    index = SuffixIndex(scratch)
    for batch in range(batches):
        index.add(suffixes.where(F.col("batch") == batch).drop("batch"))
    met = suffixes.drop("batch").join(index.repeated(), ["suffix", "around"])
    # Equal surroundings: every passage here is repeated. Other surroundings: one place for each asks.
    asks = (F.col("kinds") > 1) & (F.xxhash64("row", "first") == F.col("witness"))
    found = met.select("row", "first", "last", "place", (F.col("n") > 1).alias("sure"), asks.alias("asks"))
    found = scratch.stage(found.where("sure or asks"), "repeats")
    scratch.drop(suffixes, *(table for _, table in index.levels))

    # A sure range does not ask again, but its witness does, so a passage seen twice here is repeated.
    asked = found.where("asks").select("row", "first", "last", "place")
    written = [found]
    for group in sorted({max(1, int(length * GROUP_SHARE)), 1}, reverse=True):
        parts = scratch.stage(shared_parts(texts, asked, length, group), "parts")
        scratch.drop()
        asked = scratch.stage(_repeated(parts), "asked")
        scratch.drop(parts)
        written.append(asked)
    runs = found.where("sure").select("row", "first", "last").unionByName(asked.select("row", "first", "last"))
    runs = stage_table(runs.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("starts")), "runs")
    scratch.drop(*written)
    return runs


def removed_runs(starts: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by passages that start in the given ranges."""
    runs: list[tuple[int, int]] = []
    for first, last in sorted((s["first"], s["last"]) for s in starts or []):
        if runs and first <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], last + length))
        else:
            runs.append((first, last + length))
    return runs


def remove_repeated_passages(
    documents: DataFrame,
    length: int = PASSAGE_BYTES,
    batches: int = BATCHES,
) -> DataFrame:
    """``documents`` with ``kept_bytes``, ``n_bytes``, ``n_removed`` and ``n_spans`` added.

    ``documents`` must be a table on disk, so that its rows keep their order
    while they are read again. Every copy of a repeated passage goes, within one
    document too. A null text counts as empty. Columns that have one of the new
    names are replaced.
    """
    row = free_name(documents, "row_number")
    numbered = documents.withColumn(row, F.monotonically_increasing_id())
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = repeated_passages(numbered.select(F.col(row).alias("row"), text.alias("text")), length, batches)
    starts, result = free_name(documents, "starts"), free_name(documents, "result")
    found = found.select(F.col("row").alias(row), F.col("starts").alias(starts))

    @F.pandas_udf("kept_bytes binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        rows = []
        for value, ranges in zip(texts, places):
            data = value.encode("utf-8", "replace")
            runs = removed_runs(None if ranges is None else list(ranges), length)
            edges = [0, *(e for run in runs for e in run), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((kept, len(data), len(data) - len(kept), len(runs)))
        return pd.DataFrame(rows, columns=["kept_bytes", "n_bytes", "n_removed", "n_spans"])

    new = ["kept_bytes", "n_bytes", "n_removed", "n_spans"]
    joined = numbered.join(found, row, "left").withColumn(result, cut(text, F.col(starts)))
    return joined.select(*[c for c in documents.columns if c.lower() not in new], *[F.col(result)[n].alias(n) for n in new])


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur twice."""
    cut = remove_repeated_passages(read_documents(spark, data_dir).select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
