"""Pack tokenized documents into training sequences of a fixed length.

All documents are laid end to end and cut every ``sequence_tokens`` tokens. Only
the last sequence can need padding. The place of each document in that stream
comes from two passes: the token totals of the parts that were written, summed
in order, and the place of the document within its part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.tables import read_documents
from trafficlens.llm.tokens import END_ID, SEQUENCE_TOKENS, default_tokenizer, encode_documents


def with_stream_start(tokens: DataFrame) -> DataFrame:
    """Add ``stream_start``: the tokens before each row over all parts in order."""
    # One row for each written part, so one task can sum them.
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_start"))
    # As many rows as tasks wrote the table, so they can go to every task.
    return tokens.join(F.broadcast(firsts), "part").withColumn("stream_start", F.col("part_start") + F.col("start_in_part"))


def cut_into_sequences(tokens: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: the part of a document that lies in one sequence.

    ``tokens`` is what ``encode_documents`` returns. Pieces carry their ids, the
    place in the document (``start``), the sequence and the place there
    (``offset``). A document that goes on in the next sequence has one piece in
    each. An empty table gives no pieces.
    """
    size = F.lit(sequence_tokens).cast("long")
    placed = with_stream_start(tokens)
    first = F.expr(f"stream_start div {sequence_tokens}")
    last = F.expr(f"(stream_start + n_tokens - 1) div {sequence_tokens}")

    def piece(sequence):
        begin = F.greatest(sequence * size, F.col("stream_start"))
        end = F.least((sequence + 1) * size, F.col("stream_start") + F.col("n_tokens"))
        start = begin - F.col("stream_start")
        return F.struct(
            start.alias("start"),
            (end - begin).alias("length"),
            F.substring("ids", (start * 4 + 1).cast("int"), ((end - begin) * 4).cast("int")).alias("ids"),
            sequence.alias("sequence_id"),
            (begin - sequence * size).alias("offset"),
        )

    pieces = F.transform(F.sequence(first, last), piece)
    return placed.select("doc_id", F.col("n_tokens").alias("doc_tokens"), F.inline(pieces))


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize and pack ``documents``; see ``cut_into_sequences``.

    A null or empty text is one end id. Repeated rows and ids are packed as
    often as they come. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return cut_into_sequences(encode_documents(documents, tokenizer_file, end_id), sequence_tokens)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each token of the corpus lies after packing into sequences of 4096."""
    return piece_digests(pack_documents(read_documents(spark, data_dir), default_tokenizer()))
