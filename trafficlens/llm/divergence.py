"""Audit how the sources of each language differ in their words.

Every (language, source) group has a smoothed share for each common term. Two
groups lie as far apart as their shares differ in sum, and each group is marked
by the terms that it uses more than its language does.

Distances come from segment trees. A group's tree has the counts of its terms
as leaves, and equal subtrees are one shared node, so the many terms that a
group never uses cost almost nothing. Two trees are walked together from their
roots, level by level, and a pair of nodes that is met repeatedly is followed
and priced once. The terms are dealt into blocks, each with its own small trees,
and Spark adds up what the blocks find.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.tables import read_documents, stage_table, text_of

MIN_DOCS = 30
TOP_TERMS = 50
# Added to every count; shares are whole numbers in units of 1 / SHARE_UNITS.
SMOOTHING = 5
SHARE_UNITS = 10**9
# A block holds about this many entries (terms times sources), and at least so many terms.
BLOCK_ENTRIES = 50_000
BLOCK_TERMS = 256
# Distinct terms that a task counts before it hands them on.
TERMS_HELD = 400_000

# A-Z become lower case; other ASCII characters but a-z separate terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def term_counts(documents: DataFrame) -> DataFrame:
    """Per ``lang``, ``source`` and ``term``: occurrences ``n`` and documents ``docs``.

    Each group also has one row with an empty term and zeros, so that groups
    without terms are known. Counting happens before the shuffle, in bounded memory.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                terms = text.translate(TERM_BYTES).split()
                n, docs = held.setdefault((lang, source), (Counter(), Counter()))
                n.update(terms)
                docs.update(set(terms))
            if sum(len(n) for n, _ in held.values()) + len(held) > TERMS_HELD:
                yield from _count_rows(held)
                held = {}
        yield from _count_rows(held)

    keys = [text_of(documents, c).cast("binary").alias(c) for c in ("lang", "source", "text")]
    counted = documents.select(*keys).mapInArrow(count, "lang binary, source binary, term binary, n long, docs long")
    summed = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return summed.select(*[F.col(c).cast("string").alias(c) for c in ("lang", "source", "term")], "n", "docs")


def _count_rows(held: dict) -> Iterator[pa.RecordBatch]:
    for (lang, source), (n, docs) in held.items():
        terms = [b"", *n]
        columns = [[lang] * len(terms), [source] * len(terms), terms, [0, *n.values()], [0, *(docs[t] for t in n)]]
        kinds = [pa.binary()] * 3 + [pa.int64()] * 2
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
        yield pa.RecordBatch.from_arrays(arrays, names=["lang", "source", "term", "n", "docs"])


def share(n: Column, total: Column, n_terms: Column) -> Column:
    """The smoothed share of a term, in whole units and exact for counts of any size."""
    wide = ((n.cast("decimal(19,0)") + SMOOTHING) * F.lit(SHARE_UNITS)).cast("decimal(38,0)")
    below = (total + SMOOTHING * n_terms).cast("decimal(19,0)")
    return F.lit(1) + F.call_function("div", wide, below)


def _shares(n: np.ndarray, total: int | np.ndarray, n_terms: int) -> np.ndarray:
    """``share`` for arrays: long division by three digits at a time, so that 64 bits suffice."""
    below = np.asarray(total + SMOOTHING * n_terms)
    found, left = np.divmod(n + SMOOTHING, below)
    for _ in range(3):
        more, left = np.divmod(left * 1000, below)
        found = found * 1000 + more
    return 1 + found


def build_trees(group: np.ndarray, term: np.ndarray, n: np.ndarray, n_groups: int, depth: int):
    """Segment trees over terms 0 to 2**depth - 1 for all groups at once.

    Returns the distinct leaf counts, the levels above the leaves as arrays of
    (left, right) nodes, and each group's root. Node 0 of a level is the subtree
    of zeros; equal subtrees have the same number, whichever group they are in.
    """
    counts, node = np.unique(np.r_[0, n], return_inverse=True)
    node, levels, width, place = node[1:], [], len(counts), group * 2**depth + term
    for _ in range(depth):
        parent, at = np.unique(place >> 1, return_inverse=True)
        both = np.zeros((2, len(parent)), dtype=np.int64)
        both[place & 1, at] = node
        pairs, node = np.unique(np.r_[0, both[0] * width + both[1]], return_inverse=True)
        levels.append(np.stack([pairs // width, pairs % width]))
        node, width, place = node[1:], len(pairs), parent
    roots = np.zeros(n_groups, dtype=np.int64)
    roots[place] = node
    return counts, levels, roots


def distances(
    counts: np.ndarray, levels: list, roots: np.ndarray, totals: np.ndarray, n_terms: int, all_terms: int
) -> Iterator[np.ndarray]:
    """For each group but the last, the summed differences of shares to the groups after it.

    The trees hold ``n_terms`` of the language's ``all_terms`` common terms.
    """
    if not n_terms:
        yield from (np.zeros(left, dtype=np.int64) for left in range(len(roots) - 1, 0, -1))
        return
    padding = 2 ** len(levels) - n_terms
    for a in range(len(roots) - 1):
        b = np.arange(a + 1, len(roots))
        times, x, y = np.ones(len(b), dtype=np.int64), np.full(len(b), roots[a]), roots[a + 1 :]
        for children in reversed(levels):
            b, times = np.r_[b, b], np.r_[times, times]
            x, y = children[:, x].ravel(), children[:, y].ravel()
            # Equal pairs of nodes go on as one, with the number of places where they stand.
            width = int(max(x.max(), y.max())) + 1
            met, at = np.unique((b * width + x) * width + y, return_inverse=True)
            summed = np.zeros(len(met), dtype=np.int64)
            np.add.at(summed, at, times)
            b, x, y, times = met // width**2, met // width % width, met % width, summed
        prices = np.abs(_shares(counts[x], totals[a], all_terms) - _shares(counts[y], totals[b], all_terms)) * times
        found = np.zeros(len(roots), dtype=np.int64)
        np.add.at(found, b, prices)
        none = np.zeros(1, dtype=np.int64)
        found -= padding * np.abs(_shares(none, totals[a], all_terms) - _shares(none, totals, all_terms))
        yield found[a + 1 :]


def _block_distances(rows: pd.DataFrame) -> pd.DataFrame:
    """Distances within one block of terms; rows without a term name the groups and their totals."""
    groups = rows[rows["term"].isna()].sort_values("source")
    terms = rows[rows["term"].notna()]
    source, total, n_terms = groups["source"].to_numpy(dtype=object), groups["total"].to_numpy(), int(groups["n_terms"].iloc[0])
    # Frequent terms first: what a group lacks then lies together, in shared subtrees.
    order = terms.groupby("term")["n"].sum().sort_values(ascending=False, kind="stable").index
    depth = max(1, int(len(order) - 1).bit_length()) if len(order) else 0
    places = pd.Index(source).get_indexer(terms["source"]), order.get_indexer(terms["term"])
    trees = build_trees(*places, terms["n"].to_numpy(), len(source), depth)
    a, b = np.triu_indices(len(source), 1)
    values = np.concatenate([np.empty(0, dtype=np.int64), *distances(*trees, total, len(order), n_terms)])
    return pd.DataFrame({"lang": np.repeat(groups["lang"].to_numpy(dtype=object)[:1], len(a)), "source": source[a], "item": source[b], "value": values})


def audit_sources(documents: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    Only terms in at least ``min_docs`` documents of their language count.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In
    part ``pair`` the item is another source of the language and the value their
    distance, for all of them. In part ``term`` the item is a term with a higher
    share here than in the language, the value the difference, for the first
    ``top_terms``. Equal values are ranked by item. Null languages, sources and
    texts are read as empty; repeated rows count each time; other columns are
    ignored; an empty table gives an empty result.
    """
    counted = term_counts(documents)
    of_term = Window.partitionBy("lang", "term")
    first = F.row_number().over(of_term.orderBy("source")) == 1
    kept = counted.withColumn("in_docs", F.sum("docs").over(of_term)).withColumn("in_lang", F.sum("n").over(of_term))
    kept = kept.withColumn("first", first.cast("long")).where((F.col("term") == "") | (F.col("in_docs") >= min_docs))
    kept = stage_table(kept.select("lang", "source", "term", "n", "in_lang", "first"), "terms")

    named = F.col("term") != ""
    groups = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang").agg(
        F.coalesce(F.sum(F.when(named, F.col("first"))), F.lit(0)).alias("n_terms"),
        F.count(F.when(~named, 1)).alias("n_sources"),
        F.sum("n").alias("lang_total"),
    )
    groups = stage_table(groups.join(langs, "lang"), "groups")
    ranked = _pair_distances(kept.where(named), groups).unionByName(_marking_terms(kept.where(named), groups, top_terms))
    return ranked.select("lang", "source", "part", "item", "value", "rank")


def _pair_distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    n_blocks = F.ceil((F.col("n_terms") + 1) / F.greatest(F.lit(BLOCK_TERMS), BLOCK_ENTRIES / F.col("n_sources")))
    blocks = groups.select("lang", "source", "total", "n_terms", F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)).alias("block"))
    langs = groups.select("lang", n_blocks.alias("n_blocks")).distinct()
    terms = kept.join(langs, "lang").withColumn("block", F.pmod(F.xxhash64("term"), F.col("n_blocks")))
    rows = terms.select("lang", "block", "source", "term", "n").unionByName(blocks, allowMissingColumns=True)
    rows = rows.select("lang", "block", "source", "term", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "total", "n_terms")])
    found = rows.groupBy("lang", "block").applyInPandas(_block_distances, "lang string, source string, item string, value long")
    summed = found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = summed.unionByName(summed.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    return _rank(both, "pair")


def _marking_terms(kept: DataFrame, groups: DataFrame, top_terms: int) -> DataFrame:
    here = share(F.col("n"), F.col("total"), F.col("n_terms"))
    overall = share(F.col("in_lang"), F.col("lang_total"), F.col("n_terms"))
    more = kept.where("n > 0").join(groups, ["lang", "source"]).withColumn("value", here - overall).where("value > 0")
    return _rank(more.select("lang", "source", F.col("term").alias("item"), "value"), "term").where(F.col("rank") <= top_terms)


def _rank(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("part", F.lit(part)).withColumn("rank", F.row_number().over(order))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of the documents, and the terms that mark each source."""
    return audit_sources(read_documents(spark, data_dir))
