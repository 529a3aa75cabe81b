"""Token ids stored as wavelet matrices: compressed files that answer queries.

The corpus is cut into shards of whole documents in ascending id order. A shard
is one row of a compressed Parquet file and holds the bits of its token ids from
the highest to the lowest. After each bit, ids with a 0 move before those with a
1, in their order. With counts of the ones before each word of bits, this
answers which token stands at a place, how often a token occurs and where,
without unpacking the ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.packing import with_stream_start
from trafficlens.llm.tables import free_name, read_documents, stage_table
from trafficlens.llm.tokens import END_ID, WordEncoder, default_tokenizer

# A shard ends with the document that brings it to this many tokens.
SHARD_TOKENS = 1 << 20

SHARD_SCHEMA = (
    "part int, start_in_part long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "zeros array<long>, planes array<binary>"
)


class WaveletMatrix:
    """Token ids as bit planes with rank and select."""

    def __init__(self, length: int, zeros: list[int], planes: list[bytes]):
        self.length, self.zeros, self.planes = length, list(zeros), planes
        self._ranked: list[tuple[np.ndarray, np.ndarray]] = []

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        values = ids.astype(np.uint16 if ids.max(initial=0) < 1 << 16 else np.uint32)
        zeros, planes = [], []
        for bit in reversed(range(max(1, int(ids.max(initial=0)).bit_length()))):
            ones = (values & values.dtype.type(1 << bit)) != 0
            packed = np.packbits(ones, bitorder="little")
            planes.append(packed.tobytes() + b"\0" * (-len(packed) % 8))
            left = values.take(np.flatnonzero(~ones))
            zeros.append(len(left))
            values = np.concatenate([left, values.take(np.flatnonzero(ones))])
        return cls(len(ids), zeros, planes)

    def decode(self) -> np.ndarray:
        """All ids in their order, put back plane by plane from the lowest bit."""
        values = np.zeros(self.length, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for k, (zeros, plane) in enumerate(zip(reversed(self.zeros), reversed(self.planes))):
            bits = np.frombuffer(plane, dtype=np.uint8)
            ones = np.unpackbits(bits, count=self.length, bitorder="little").view(bool)
            before = np.empty_like(values)
            before[np.flatnonzero(~ones)] = values[:zeros]
            before[np.flatnonzero(ones)] = values[zeros:] | values.dtype.type(1 << k)
            values = before
        return values.astype("<u4")

    def _rank_tables(self) -> list[tuple[np.ndarray, np.ndarray]]:
        if not self._ranked:
            for plane in self.planes:
                words = np.r_[np.frombuffer(plane, dtype="<u8"), np.uint64(0)]
                counts = np.cumsum(np.bitwise_count(words), dtype=np.int64)
                self._ranked.append((words, np.r_[0, counts[:-1]]))
        return self._ranked

    @staticmethod
    def _ones_before(table: tuple[np.ndarray, np.ndarray], place: int) -> int:
        words, counts = table
        rest = int(words[place >> 6]) & ((1 << (place & 63)) - 1)
        return int(counts[place >> 6]) + rest.bit_count()

    def access(self, place: int) -> int:
        """The token at ``place``."""
        token = 0
        for table, zeros in zip(self._rank_tables(), self.zeros):
            bit = int(table[0][place >> 6]) >> (place & 63) & 1
            ones = self._ones_before(table, place)
            place = zeros + ones if bit else place - ones
            token = token << 1 | bit
        return token

    def _range_of(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie after the last plane."""
        start, bits = 0, len(self.planes)
        if token >> bits:
            return 0, 0
        for k, (table, zeros) in enumerate(zip(self._rank_tables(), self.zeros)):
            a, b = self._ones_before(table, start), self._ones_before(table, end)
            start, end = (zeros + a, zeros + b) if token >> (bits - 1 - k) & 1 else (start - a, end - b)
        return start, end

    def rank(self, token: int, end: int) -> int:
        """How often ``token`` occurs before ``end``."""
        start, end = self._range_of(token, end)
        return end - start

    def count(self, token: int) -> int:
        return self.rank(token, self.length)

    def occurrences(self, token: int) -> np.ndarray:
        """The places of ``token``, in order."""
        places = np.arange(*self._range_of(token, self.length))
        for k, (zeros, plane) in enumerate(zip(reversed(self.zeros), reversed(self.planes))):
            bits = np.unpackbits(np.frombuffer(plane, dtype=np.uint8), count=self.length, bitorder="little")
            side = token >> k & 1
            places = np.flatnonzero(bits == side)[places - zeros * side]
        return places


def write_token_shards(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Encode ``documents`` in ascending id order and write them as wavelet matrices.

    Returns the written table, one row per shard. A null or empty text holds the
    end id alone; null ids come first; rows with the same id stay side by side.
    A document is never cut, so a very long one fills a shard of its own.
    """
    text = free_name(documents, "text_or_empty")
    order = free_name(documents, "row_number")
    plain = documents.select(
        documents["doc_id"].cast("long").alias("doc_id"),
        F.coalesce(documents["text"].cast("string"), F.lit("")).alias(text),
        F.monotonically_increasing_id().alias(order),
    )
    ordered = plain.repartitionByRange("doc_id", order).sortWithinPartitions("doc_id", order)
    end = np.array([end_id], dtype="<u4").tobytes()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = WordEncoder(tokenizer_file)
        part, start = TaskContext.get().partitionId(), 0
        held: list[bytes] = []
        names: list[int | None] = []

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(held), dtype="<u4"))
            row = {
                "part": part,
                "start_in_part": start,
                "n_tokens": matrix.length,
                "doc_ids": names,
                "doc_tokens": [len(x) // 4 for x in held],
                "zeros": matrix.zeros,
                "planes": matrix.planes,
            }
            return pa.RecordBatch.from_pylist([row], schema=SHARD_ARROW)

        size = 0
        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1))):
                held.append(ids + end)
                names.append(name)
                size += len(held[-1]) // 4
                if size >= shard_tokens:
                    yield shard()
                    start, size, held, names = start + size, 0, [], []
        if held:
            yield shard()

    return stage_table(ordered.select("doc_id", text).mapInArrow(build, SHARD_SCHEMA), "token-shards")


SHARD_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("start_in_part", pa.int64()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int64())),
        ("zeros", pa.list_(pa.int64())),
        ("planes", pa.list_(pa.binary())),
    ]
)


def read_token_shards(shards: DataFrame) -> DataFrame:
    """Per document, in the order of the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum covers the
    ids as they are read back, as little-endian unsigned 32-bit integers.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, length, names, sizes, zeros, planes = (c[row] for c in batch.columns)
                ids = WaveletMatrix(length.as_py(), zeros.as_py(), planes.as_py()).decode()
                lengths = sizes.values.to_numpy()
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [names.values, pa.array(start.as_py() + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    placed = with_stream_start(shards)
    return placed.select("stream_start", "n_tokens", "doc_ids", "doc_tokens", "zeros", "planes").mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and list what a reader finds in them."""
    return read_token_shards(write_token_shards(read_documents(spark, data_dir), default_tokenizer()))
