"""Bag-of-words logistic scoring with a weight table.

A model given as ``intercept`` plus one weight per term is applied as a
native expression: the post's terms are folded with ``aggregate`` and looked
up in literal maps, so scoring is a projection (no shuffle, no join, no
Python). A weight table that is itself a DataFrame, of any size, is joined
(``score_with_weight_table``). A trained MLlib model is applied with its own
``PipelineModel.transform`` (see ``classifier``).
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.text import ENGLISH_STOP_WORDS, clean_text_spaced, regex_tokens
from trafficlens.operators.labels import with_terms
from trafficlens.session import small_side

# Literal maps are scanned linearly, so the terms of larger tables are dealt into many small maps.
MAX_LITERAL_TERMS = 256
TERMS_PER_MAP = 8


@dataclass(frozen=True)
class TermWeights:
    """A binary logistic model on raw term counts: z = b + sum(w_t * n_t)."""

    intercept: float
    weights: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.5

    def effective_weights(self) -> dict[str, float]:
        # Stop words are removed before counting, so their weights never apply.
        stop = set(ENGLISH_STOP_WORDS)
        return {t: w for t, w in self.weights.items() if t.lower() not in stop}

    def z(self, tokens: Column) -> Column:
        """Linear score from an array of (lower-case) tokens."""
        weights = self.effective_weights()
        if not weights:
            return F.lit(float(self.intercept))
        if len(weights) <= MAX_LITERAL_TERMS:
            table = F.create_map(*[x for t, w in weights.items() for x in (F.lit(t), F.lit(float(w)))])

            def weight(t: Column) -> Column:
                return F.try_element_at(table, t)

        else:
            maps = [{} for _ in range(len(weights) // TERMS_PER_MAP)]
            for t, w in weights.items():
                maps[crc32(t.encode()) % len(maps)][t] = float(w)
            dealt = F.from_json(F.lit(json.dumps(maps)), "array<map<string,double>>")

            def weight(t: Column) -> Column:
                return F.try_element_at(F.get(dealt, (F.crc32(t.cast("binary")) % len(maps)).cast("int")), t)

        total = F.aggregate(tokens, F.lit(0.0), lambda acc, t: acc + F.coalesce(weight(t), F.lit(0.0)))
        return F.lit(float(self.intercept)) + total


# Hand-set stand-in for a trained incident model (intercept and term weights).
FIXED_INCIDENT_MODEL = TermWeights(
    intercept=-1.25,
    weights={"accident": 1.5, "disabled": 1.0, "delays": 1.0, "traffic": 0.5, "web": -2.0, "sunset": -1.0},
)


def text_tokens(text: Column) -> Column:
    """Tokens the classifier sees: cleaned (spaced), lower-cased word runs."""
    return regex_tokens(clean_text_spaced(text))


def probability(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def score_text(df: DataFrame, text_col: str, model: TermWeights = FIXED_INCIDENT_MODEL) -> DataFrame:
    """Add ``z``, ``p_incident`` and ``prediction`` (1.0 when p > threshold)."""
    z = model.z(text_tokens(F.col(text_col)))
    return (
        df.withColumn("z", z)
        .withColumn("p_incident", probability(F.col("z")))
        .withColumn("prediction", F.when(F.col("p_incident") > model.threshold, 1.0).otherwise(0.0))
    )


def score_with_weight_table(posts: DataFrame, weights: DataFrame, key: str = "status_id", text_col: str = "text") -> DataFrame:
    """Score posts with a table ``(term, weight)`` of any size; the null term is the intercept.

    Returns ``key``, ``n_known`` (occurrences of listed terms), ``z``,
    ``p_incident`` and ``prediction``. The terms of a post are looked up by a join
    and summed per post, which keeps the posts' partitioning by key where the
    table is small enough to broadcast. Posts without a listed term keep their row.
    """
    listed = weights.where("term is not null").select(F.col("term").alias("listed"), "weight")
    intercept = weights.where("term is null").agg(F.coalesce(F.sum("weight"), F.lit(0.0))).first()[0]
    terms = with_terms(posts.select(key, F.col(text_col).alias("text"))).select(key, F.explode_outer("terms").alias("term"))
    found = terms.join(small_side(listed), F.col("term") == F.col("listed"), "left")
    sums = found.groupBy(key).agg(F.count("listed").alias("n_known"), F.coalesce(F.sum("weight"), F.lit(0.0)).alias("sum"))
    scored = sums.withColumn("z", F.lit(intercept) + F.col("sum"))
    scored = scored.withColumn("p_incident", probability(F.col("z")))
    prediction = F.when(F.col("p_incident") > 0.5, 1.0).otherwise(0.0)
    return scored.select(key, "n_known", "z", "p_incident", prediction.alias("prediction"))
