"""Draw documents that resemble a target collection, by importance resampling.

Every run of one or two consecutive words is a feature, hashed to a bucket by
its CRC-32. A bucket's gain is the log ratio of its share in the target texts
to its share in the documents; a document's weight is its mean gain. Adding
Gumbel noise to the weights and keeping the highest sums draws documents
without replacement, in proportion to the exponential of their weight.

No run of words is hashed on its own. One scan of a document stores the CRC of
everything before and after each word; the CRC of any run follows from two of
these values, because CRCs are linear: what came before the run is shifted by
the run's length and cancelled.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.tables import read_documents, stage_table, text_of

MAX_WORDS = 2
BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 25
SEED = 7

# A-Z become lower case; digits, letters and all bytes of longer characters stay; the rest separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class CrcShift:
    """What a CRC-32 becomes when a number of zero bytes follows, for whole arrays.

    That change is linear over GF(2), so it is looked up byte by byte. There is
    one table for each power of two of the number of zeros.
    """

    def __init__(self) -> None:
        self._tables: list[np.ndarray] = []

    def _table(self, power: int) -> np.ndarray:
        while len(self._tables) <= power:
            values = (np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]).astype(np.uint32)
            if self._tables:
                half = self._tables[-1]
                table = _look_up(half, _look_up(half, values))
            else:
                zero = crc32(b"\0")
                table = np.array([[crc32(b"\0", int(v)) ^ zero for v in row] for row in values], dtype=np.uint32)
            self._tables.append(table)
        return self._tables[power]

    def __call__(self, crcs: np.ndarray, zeros: np.ndarray) -> np.ndarray:
        out = crcs.copy()
        for power in range(int(zeros.max(initial=0)).bit_length()):
            chosen = np.flatnonzero(zeros >> power & 1)
            out[chosen] = _look_up(self._table(power), out[chosen])
        return out


def _look_up(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    return table[0][values & 255] ^ table[1][values >> 8 & 255] ^ table[2][values >> 16 & 255] ^ table[3][values >> 24]


def feature_crcs(words: list[bytes], max_words: int, shift: CrcShift) -> np.ndarray:
    """The CRC-32 of every run of 1 to ``max_words`` words, joined by single spaces."""
    before, after, crc = [], [], 0
    for word in words:
        before.append(crc)
        crc = crc32(word, crc)
        after.append(crc)
        crc = crc32(b" ", crc)
    before, after = np.array(before, dtype=np.uint32), np.array(after, dtype=np.uint32)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    runs = []
    for n in range(1, min(max_words, len(words)) + 1):
        starts = slice(0, len(words) - n + 1)
        size = ends[n - 1 :] - (ends - lengths)[starts]
        runs.append(after[n - 1 :] ^ shift(before[starts], size))
    return np.concatenate(runs) if runs else np.empty(0, dtype=np.uint32)


def bucket_counts(texts: DataFrame, column: str = "text", max_words: int = MAX_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; as many numbers as buckets, at any input size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift, total = CrcShift(), np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                found = feature_crcs(words_of(text.as_py()), max_words, shift)
                total += np.bincount(found % buckets, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    rows = texts.select(text_of(texts, column).cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, dtype=np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most ``buckets`` rows
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of smoothed shares, rounded down."""
    s, t, size = documents.astype(float), target.astype(float), float(len(target))
    return np.floor(1000 * np.log((t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size)))).astype(np.int64)


def draw_like_target(
    documents: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    max_words: int = MAX_WORDS,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Weigh every document and draw ``percent`` of those with at least ``min_words`` words.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and
    ``rank`` (1 for the highest score; null for documents not drawn), one row
    for each row of ``documents``. Null and empty texts have no features and
    weight 0. Equal scores go to the smaller id, null ids first; rows that
    repeat an id and its text follow one another. Other columns are ignored,
    and an empty table gives an empty result. Memory for one text is a small
    multiple of its length. The noise depends on seed and id alone, so no result
    depends on how the rows are dealt out.
    """
    gains = bucket_gains(
        bucket_counts(documents, max_words=max_words, buckets=buckets), bucket_counts(target, max_words=max_words, buckets=buckets)
    )

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = CrcShift()
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = words_of(text.as_py())
                found = feature_crcs(words, max_words, shift)
                rows.append((len(words), len(found), int(gains[found % buckets].sum()) // max(1, len(found))))
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ((), (), ()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_words", "n_features", "weight"])

    texts = documents.select(documents["doc_id"], text_of(documents).cast("binary").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    weighed = texts.mapInArrow(weigh, f"doc_id {id_type}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stage_table(weighed.withColumn("score", F.col("weight") + noise), "weighed")
    return _with_ranks(scored, F.col("n_words") >= min_words, percent)


def _with_ranks(scored: DataFrame, eligible, percent: int) -> DataFrame:
    """Rank the top ``percent`` of the eligible rows without sorting them in one task.

    Scores are whole numbers between narrow limits (thousandths of logarithms),
    so the table of distinct scores stays small. It tells how many rows lie above
    each score; within a score, which the noise spreads evenly, ids decide.
    """
    sizes = scored.where(eligible).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    above = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    drawn = F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100)
    places = sizes.select("score", above.alias("above"), drawn.alias("drawn"))
    within = F.row_number().over(Window.partitionBy("score", eligible).orderBy("doc_id", "n_features", "weight"))
    ranked = scored.withColumn("within", within).join(F.broadcast(places), "score", "left")
    rank = F.when(eligible & (F.col("above") + F.col("within") <= F.col("drawn")), F.col("above") + F.col("within"))
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score", rank.alias("rank"))


def keep_drawn(documents: DataFrame, drawn: DataFrame) -> DataFrame:
    """The documents that ``draw_like_target`` drew, with all their columns."""
    return documents.join(drawn.where("rank is not null").select("doc_id").distinct(), "doc_id", "left_semi")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter of the documents drawn for their likeness to the benchmark texts."""
    target = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    drawn = draw_like_target(read_documents(spark, data_dir), target)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
