"""Prepare a corpus for training: from raw documents to packed sequences.

Toxic documents go, one document of each near-duplicate group stays, passages
that still repeat are cut out, personal data is masked, and what is left is
tokenized and packed. Each stage reads the table that the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm import packing, personal, simhash, suffixes, toxicity
from trafficlens.llm.tables import free_name, read_documents, stage_table
from trafficlens.llm.tokens import default_tokenizer


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.train_toxicity_model(read_documents(spark, sf_dir), labels))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts; null texts stay null.

    A cut can fall inside a character; the bytes left of it are dropped.
    """
    given = free_name(docs, "given_text")
    cut = suffixes.remove_repeated_passages(docs.withColumn(given, F.col("text")))
    left = F.col("kept_bytes").cast("string")
    whole = F.when(F.is_valid_utf8(left), left).otherwise(F.regexp_replace(F.make_valid_utf8(left), "\ufffd", ""))
    return _with_lengths(cut.withColumn("text", F.when(F.col(given).isNotNull(), whole)).select(*docs.columns))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place."""
    return _with_lengths(personal.mask_personal_data(docs, personal.train_span_model(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and lay them out in sequences of 4096 tokens."""
    return packing.pack_documents(docs, default_tokenizer())


def _with_lengths(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeats),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each written before the next reads it."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name)
    return docs
