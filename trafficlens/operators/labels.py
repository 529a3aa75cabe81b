"""Training-data operators: splits, vocabulary, term counts and label index.

The vocabulary is fitted with DataFrame aggregations so its order is total
(count descending, then term) and does not depend on partitioning; the result
is bounded by the vocabulary size and becomes an MLlib ``CountVectorizerModel``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.text import clean_text_spaced, regex_tokens, remove_stop_words

SPLIT_SEED = 100
# A post is a test post when md5('<seed>:<post_id>') starts with at least this.
TEST_FROM_PREFIX = "b333"
VOCAB_SIZE = 10_000
MIN_DOC_FREQ = 5


def is_test(post_id: Column, seed: int = SPLIT_SEED) -> Column:
    """Reproducible ~70/30 split: depends only on the post's own id."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), post_id.cast("string")))
    return F.substring(digest, 1, 4) >= F.lit(TEST_FROM_PREFIX)


def split_name(post_id: Column, seed: int = SPLIT_SEED) -> Column:
    return F.when(is_test(post_id, seed), "test").otherwise("train")


def distinct_posts(labeled: DataFrame) -> DataFrame:
    """One row per post_id; repeated rows of a post are identical copies."""
    return labeled.distinct()


def with_terms(df: DataFrame, text_col: str = "text", out: str = "terms") -> DataFrame:
    """Add classifier terms: cleaned text, word tokens, stop words removed."""
    tokens = df.withColumn("_tokens", regex_tokens(clean_text_spaced(F.col(text_col))))
    return remove_stop_words(tokens, "_tokens", out).drop("_tokens")


def term_stats(posts_with_terms: DataFrame, key: str = "post_id") -> DataFrame:
    """Per term: doc_freq (posts containing it) and total_count (occurrences).

    Counted per (post, term) first, which reuses the posts' partitioning on
    ``key``; the per-term merge then pre-aggregates map side, so a term that
    appears in a third of all posts costs one row per task, not one task.
    """
    per_post = (
        posts_with_terms.select(key, F.explode("terms").alias("term"))
        .groupBy(key, "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_post.groupBy("term").agg(
        F.count(F.lit(1)).alias("doc_freq"), F.sum("n").alias("total_count")
    )


def fit_vocabulary(
    posts_with_terms: DataFrame, size: int = VOCAB_SIZE, min_df: int = MIN_DOC_FREQ, key: str = "post_id"
) -> DataFrame:
    """The ``size`` most frequent terms among those in at least ``min_df`` posts.

    Ranked by total_count descending, then term ascending. Columns:
    term_index (0-based), term, doc_freq, total_count. Raises when no term
    qualifies, rather than yield an empty vocabulary.
    """
    stats = term_stats(posts_with_terms, key).filter(F.col("doc_freq") >= min_df)
    order = [F.col("total_count").desc(), F.col("term").asc()]
    top = stats.orderBy(*order).limit(size)
    if top.limit(1).count() == 0:
        raise ValueError(f"no term occurs in at least {min_df} posts; the vocabulary would be empty")
    # ``top`` holds at most ``size`` rows, so the global ranking window is small.
    ranked = top.withColumn("term_index", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))
    return ranked.select("term_index", "term", "doc_freq", "total_count")


def term_counts(posts_with_terms: DataFrame, vocabulary: DataFrame, key: str = "post_id") -> DataFrame:
    """(key, term_index, term, n) for every vocabulary term occurring in a post."""
    vocab = F.broadcast(vocabulary.select("term", "term_index"))  # bounded by the vocabulary size
    return (
        posts_with_terms.select(key, F.explode("terms").alias("term"))
        .join(vocab, "term")
        .groupBy(key, "term_index", "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def index_labels(posts: DataFrame, label_col: str = "class") -> DataFrame:
    """Number the classes 0.0, 1.0, ... by descending frequency.

    Ties go to the class whose decimal string sorts first, as MLlib's
    ``StringIndexer`` does. Columns: class, label, n_posts.
    """
    counts = posts.filter(F.col(label_col).isNotNull()).groupBy(label_col).agg(F.count(F.lit(1)).alias("n_posts"))
    # One row per class value: a handful of rows.
    w = Window.orderBy(F.col("n_posts").desc(), F.col(label_col).cast("string").asc())
    return counts.withColumn("label", (F.row_number().over(w) - 1).cast("double")).select(
        label_col, "label", "n_posts"
    )
