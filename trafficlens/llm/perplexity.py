"""Quality rules: repetition and length, and how usual a text's characters are.

A modified Kneser-Ney model of character n-grams is counted over all documents
of a language. Documents whose perplexity lies far below (copied phrases) or far
above (noise) what is usual for their language are rejected.

The model holds every n-gram of the corpus as it is written, so it grows with
the corpus and never has to fit in one place: it is a table that Spark counts,
fits and joins. Documents are scored in blocks, each beside the n-grams that
occur in it. An n-gram counts as often as other documents hold it, so that no
text makes itself look usual.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.tables import read_documents, stage_table

ORDER = 4
# Stands before the first character of a text.
START = "\n"
# Documents are counted and scored in blocks of about this many characters.
BLOCK_CHARACTERS = 16_000_000
# N-grams of single documents that are held before they are added up.
NGRAMS_HELD = 1_000_000

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"
# How many times the middle half's width a log-perplexity may lie outside it.
BAND_WIDTHS = 12.0
# The middle half is taken to be at least this wide (natural logarithm).
LEAST_WIDTH = 0.03


# --- character n-grams -------------------------------------------------------------------


def ngrams_of(text: str, order: int = ORDER) -> np.ndarray:
    """The code points of the n-gram that ends at each character, one row each."""
    points = np.frombuffer((START * (order - 1) + text).encode("utf-32-le", "replace"), dtype="<u4")
    return np.lib.stride_tricks.sliding_window_view(points, order)


def ngram_keys(ngrams: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of code points."""
    keys = np.zeros(len(ngrams), dtype=np.uint64)
    for column in ngrams.T:
        keys ^= column
        keys *= np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return keys


def _add_up(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, numbers, ngrams = (np.concatenate(x) for x in zip(*parts))
    keys, first, of = np.unique(keys, return_index=True, return_inverse=True)
    return keys, np.bincount(of, numbers).astype(np.int64), ngrams[first]


def in_blocks(documents: DataFrame) -> DataFrame:
    """``doc_id, text, lang`` without nulls in text and language, and the ``block``, of one language, of each document."""

    def filled(name: str) -> Column:
        return F.coalesce(documents[name].cast("string"), F.lit("")).alias(name)

    plain = documents.select("doc_id", filled("text"), filled("lang"))
    blocks = plain.groupBy("lang").agg((F.sum(F.length("text").cast("long")) / BLOCK_CHARACTERS + 1).cast("long").alias("blocks"))
    block = F.xxhash64("lang", F.pmod(F.xxhash64("doc_id", "text"), "blocks")).alias("block")
    # One row for each language.
    return plain.join(F.broadcast(blocks), "lang").select("doc_id", "text", "lang", block)


def count_ngrams(blocks: DataFrame, order: int = ORDER) -> DataFrame:
    """``(block, lang, ngram, n)``: how many documents of a block hold each n-gram."""

    def count(group: pa.Table) -> pa.Table:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        size = 0
        for text in group["text"]:
            ngrams = ngrams_of(text.as_py(), order)
            keys = ngram_keys(ngrams)
            by_key = np.argsort(keys)
            first = by_key[np.r_[True, np.diff(keys[by_key]) != 0]]
            held.append((keys[first], np.ones(len(first)), ngrams[first]))
            size += len(first)
            if size > NGRAMS_HELD:
                held, size = [_add_up(held)], 0
        _, numbers, ngrams = _add_up(held)
        joined = ngrams.astype("<u4").tobytes().decode("utf-32-le")
        written = [joined[i : i + order] for i in range(0, len(joined), order)]
        block, lang = (pa.repeat(group[name][0], len(written)) for name in ("block", "lang"))
        return pa.table([block, lang, pa.array(written, pa.string()), pa.array(numbers)], ["block", "lang", "ngram", "n"])

    texts = blocks.where("text != ''").select("block", "lang", "text")
    return texts.groupBy("block").applyInArrow(count, "block long, lang string, ngram string, n long")


# --- the language model -----------------------------------------------------------------


def _discounts(counts: DataFrame) -> DataFrame:
    """What is taken off counts of one, two, and three or more in each language."""
    ones = [F.count_if(F.col("n") == i).alias(f"n{i}") for i in (1, 2, 3, 4)]
    share = F.col("n1") / F.greatest(F.lit(1), F.col("n1") + 2 * F.col("n2"))

    def off(i: int) -> Column:
        value = F.when(F.col(f"n{i}") > 0, i - (i + 1) * share * F.col(f"n{i + 1}") / F.col(f"n{i}")).otherwise(0.5)
        return F.least(F.greatest(value, F.lit(0.1)), F.lit(i - 0.1)).alias(f"off{i}")

    return counts.groupBy("lang").agg(*ones).select("lang", off(1), off(2), off(3))


def fit_kneser_ney(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """``(lang, ngram, chance)``: the chance of each n-gram's last character after those before it.

    ``counts`` has ``lang, ngram, n``. Rows with a count of 0 are n-grams that the
    model has not seen; they get what backing off gives. Shorter n-grams count
    the characters that they are seen to follow.
    """
    levels = [counts.select("lang", "ngram", "n")]
    for length in range(order - 1, 0, -1):
        shorter = F.substring("ngram", 2, length).alias("ngram")
        levels.insert(0, levels[0].groupBy("lang", shorter).agg(F.count_if(F.col("n") > 0).alias("n")))
    chances = levels[0].groupBy("lang").agg((1 / F.count(F.lit(1))).alias("lower")).withColumn("shorter", F.lit(""))
    for length, level in enumerate(levels, 1):
        after = Window.partitionBy("lang", F.substring("ngram", 1, length - 1))
        n = F.col("n")
        taken = F.when(n == 0, 0.0).when(n == 1, F.col("off1")).when(n == 2, F.col("off2")).otherwise(F.col("off3"))
        level = level.join(F.broadcast(_discounts(level)), "lang").withColumn("taken", taken)
        level = level.withColumn("total", F.sum("n").over(after)).withColumn("rest", F.sum("taken").over(after))
        level = level.withColumn("shorter", F.substring("ngram", 2, length - 1)).join(chances, ["lang", "shorter"])
        seen = (n - F.col("taken") + F.col("rest") * F.col("lower")) / F.col("total")
        chance = F.when(F.col("total") > 0, seen).otherwise(F.col("lower"))
        chances = level.select("lang", F.col("ngram").alias("shorter"), chance.alias("lower"))
    return chances.select("lang", F.col("shorter").alias("ngram"), F.col("lower").alias("chance"))


def ngram_chances(blocks: DataFrame, order: int = ORDER) -> DataFrame:
    """``(block, ngram, chance)`` for the n-grams of each block, by the documents of all blocks."""
    counted = stage_table(count_ngrams(blocks, order), "ngrams")
    others = counted.groupBy("lang", "ngram").agg((F.sum("n") - 1).alias("n"))
    chances = fit_kneser_ney(others, order)
    return counted.join(chances, ["lang", "ngram"]).select("block", "ngram", F.col("chance").cast("float"))


# --- rules on one text ---------------------------------------------------------------------


def text_measures(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated windows."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    blanks = sum(data.count(b) for b in (b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r"))
    symbols = sum(data.count(bytes([s])) for s in SYMBOLS)
    lines = [x for x in data.split(b"\n") if x.strip()]
    return len(words), len(text) - blanks, symbols, len(lines) - len(set(lines)), repeated_words(words)


def repeated_words(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """Words covered by windows of ``size`` words that the text holds twice or more."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    windows = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        windows *= np.uint64(0x9E3779B97F4A7C15)
        windows += hashes[i : i + n]
    order = np.argsort(windows)
    equal = np.diff(windows[order]) == 0
    if not equal.any():
        return 0
    again = np.zeros(n, dtype=bool)
    again[order[1:][equal]] = True
    again[order[:-1][equal]] = True
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[:n] += again
    edges[size : size + n] -= again
    return int((np.cumsum(edges) > 0).sum())


def measure_documents(documents: DataFrame, order: int = ORDER) -> DataFrame:
    """The measures of every whole text and its log-perplexity in its language; a null language is one of its own."""
    id_type = documents.schema["doc_id"].dataType.simpleString()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def measure(group: pa.Table, model: pa.Table) -> pa.Table:
        points = np.frombuffer("".join(model["ngram"].to_pylist()).encode("utf-32-le"), dtype="<u4")
        known = ngram_keys(points.reshape(-1, order))
        by_key = np.argsort(known)
        known, chances = known[by_key], np.log(model["chance"].to_numpy().astype(float))[by_key]
        rows, scores = [], []
        for text in group["text"]:
            value = text.as_py()
            rows.append(text_measures(value))
            # In ascending order, keys are found several times as fast.
            found = chances[np.searchsorted(known, np.sort(ngram_keys(ngrams_of(value, order))))] if value else np.zeros(1)
            scores.append(-float(found.mean()))
        columns = [pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5
        return pa.table(
            [group["doc_id"], group["lang"], *columns, pa.array(scores, pa.float64())],
            names=["doc_id", "lang", *names, "log_perplexity"],
        )

    schema = f"doc_id {id_type}, lang string, {', '.join(f'{n} long' for n in names)}, log_perplexity double"
    blocks = in_blocks(documents)
    return blocks.groupBy("block").cogroup(ngram_chances(blocks, order).groupBy("block")).applyInArrow(measure, schema)


def judge_documents(documents: DataFrame, band_widths: float = BAND_WIDTHS) -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed``: fewer than 20 words, or more than 30 % of them in repeated
    windows. ``kept``: passed that, and the perplexity lies in the band of its
    language: the middle half of all documents that pass, and ``band_widths``
    times its width to either side. Null texts count as empty and fail; an
    empty table gives an empty result.
    """
    measured = stage_table(measure_documents(documents), "text-measures")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    measured = measured.withColumn("base_failed", failed)
    middle = F.percentile_approx("log_perplexity", F.lit([0.25, 0.75]), 10_000)
    bands = measured.where("not base_failed").groupBy("lang").agg(middle.alias("middle"))
    low, high = F.col("middle")[0], F.col("middle")[1]
    margin = band_widths * F.greatest(high - low, F.lit(LEAST_WIDTH))
    bands = bands.select("lang", (low - margin).alias("lowest"), (high + margin).alias("highest"))
    inside = F.col("log_perplexity").between(F.col("lowest"), F.col("highest"))
    # One row for each language.
    return measured.join(F.broadcast(bands), "lang", "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is fit for training."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judge_documents(read_documents(spark, data_dir)).select(*columns, "log_perplexity", "lowest", "highest")
