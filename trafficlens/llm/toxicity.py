"""Toxicity of documents on an ordered scale of severity.

A cumulative-link model has one weight for each hashed word or word start (which
catches inflected forms) and ordered thresholds between the grades; all thresholds share the weights. It gives the
chance that a document lies above each threshold. Their sum is the expected
severity.
"""

from __future__ import annotations

import math
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.tables import free_name, read_documents

# Hashed word features.
BUCKETS = 1 << 20
STARTS = (4, 6)
# The model is fitted on at most this many labelled documents of each label.
SAMPLE_PER_LABEL = 4_000
GRADES = 4
# Features whose share among toxic and clean documents differs by less than so many
# standard errors are left out, so that long texts don't add up noise.
LEAST_DIFFERENCE = 4.0
# The limit for rejecting is found with as many fits, each of which leaves one part of the rows out.
FOLDS = 5
# A word marks toxic text if it is so much more common there, in so many documents.
MARKER_RATIO, MARKER_DOCUMENTS = 8.0, 5

WORD = re.compile(r"[^\W\d_]+")


def word_features(text: str | None, buckets: int = BUCKETS) -> np.ndarray:
    """The distinct hashed words and word starts of a whole text, in any letter case."""
    words = set(WORD.findall((text or "").lower()))
    words |= {f"{w[:n]}*" for n in STARTS for w in words if len(w) >= n}
    found = np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) for w in words), dtype=np.int64, count=len(words))
    return np.unique(found % buckets)


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray
    # Documents at least this likely to be toxic at all are rejected.
    reject_at: float = 0.5
    # How many times as many rows a clean row of the fitted sample stands for as a toxic one.
    clean_odds: float = 1.0

    def above(self, score: np.ndarray) -> np.ndarray:
        """For each document and threshold, the chance to lie above it among all labelled documents."""
        chance = 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - np.asarray(score)[:, None], -60, 60)))
        return chance / (chance[:, :1] + self.clean_odds * (1 - chance[:, :1]))


def fit_ordinal(
    features: list[np.ndarray],
    grades: np.ndarray,
    n_grades: int,
    buckets: int = BUCKETS,
    penalty: float = 1e-4,
    steps: int = 300,
    rate: float = 0.05,
) -> OrdinalModel:
    """Fit shared weights and ordered thresholds by maximum likelihood (Adam steps).

    Without rows, or with one grade only, the weights stay zero and the
    thresholds reflect how often each grade occurs.
    """
    grades = np.asarray(grades, dtype=np.int64)
    counts = np.bincount(grades, minlength=n_grades) + 0.5
    above = 1 - np.cumsum(counts)[:-1] / counts.sum()
    start = np.log((1 - above) / above)
    if len(np.unique(grades)) < 2:
        return OrdinalModel(np.zeros(buckets, dtype=np.float32), start)
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    used, columns = np.unique(np.concatenate(features), return_inverse=True)
    # The parameters: weights, the first threshold, logarithms of the steps to the next ones.
    x = np.r_[np.zeros(len(used)), start[0], np.log(np.maximum(np.diff(start), 1e-2))]
    mean, square = np.zeros_like(x), np.zeros_like(x)
    n = len(features)
    for step in range(1, steps + 1):
        weights, gaps = x[: len(used)], np.exp(x[len(used) + 1 :])
        limits = np.r_[-np.inf, x[len(used)] + np.r_[0, np.cumsum(gaps)], np.inf]
        score = np.bincount(rows, weights[columns], minlength=n)
        high = 1 / (1 + np.exp(np.clip(score - limits[grades + 1], -60, 60)))
        low = 1 / (1 + np.exp(np.clip(score - limits[grades], -60, 60)))
        chance = np.maximum(high - low, 1e-9)
        by_limit = np.bincount(grades, low * (1 - low) / chance, minlength=n_grades)[1:]
        by_limit = by_limit - np.bincount(grades, high * (1 - high) / chance, minlength=n_grades)[:-1]
        by_weight = np.bincount(columns, (1 - high - low)[rows], minlength=len(used)) / n + penalty * weights
        by_gap = np.cumsum(by_limit[::-1])[::-1] / n
        slope = np.r_[by_weight, by_gap[0], by_gap[1:] * gaps]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        x -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(buckets, dtype=np.float32)
    weights[used] = x[: len(used)]
    return OrdinalModel(weights, x[len(used)] + np.r_[0, np.cumsum(np.exp(x[len(used) + 1 :]))])


def severity_grades(features: list[np.ndarray], toxic: np.ndarray, n_grades: int = GRADES) -> np.ndarray:
    """Grades from yes/no labels: 0 for clean text, else by how many marker words a text holds.

    Marker words are much more common in toxic than in clean documents. A toxic
    document has grade 1 with at most one of them, 2 with two, and so on.
    """
    toxic = np.asarray(toxic, dtype=bool)
    if not len(features):
        return np.zeros(0, dtype=np.int64)
    size = max((int(f.max()) + 1 for f in features if len(f)), default=1)
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    columns = np.concatenate(features).astype(np.int64)
    bad = np.bincount(columns[toxic[rows]], minlength=size)
    good = np.bincount(columns[~toxic[rows]], minlength=size)
    rate = (bad / max(1, toxic.sum())) / ((good + 1) / max(1, (~toxic).sum() + 1))
    marker = (rate >= MARKER_RATIO) & (bad >= MARKER_DOCUMENTS)
    held = np.bincount(rows, marker[columns], minlength=len(features)).astype(np.int64)
    return np.where(toxic, np.clip(held, 1, n_grades - 1), 0)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_per_label: int = SAMPLE_PER_LABEL,
) -> OrdinalModel:
    """Fit the model on labelled documents, at most ``sample_per_label`` of each label.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1); rows with a null are left
    out. The sample is drawn by a hash of the id, so it is the same in each run.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int"))
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_label)
        chosen = part if chosen is None else chosen.unionByName(part)

    @F.pandas_udf("array<int>")
    def features_of(texts: pd.Series) -> pd.Series:
        return pd.Series([word_features(t).astype(np.int32) for t in texts])

    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    rows = chosen.join(texts, "doc_id").select("doc_id", "toxic", features_of("text").alias("features"))
    sample = rows.toPandas().sort_values("doc_id")
    features = [np.asarray(f, dtype=np.int64) for f in sample["features"]]
    toxic = sample["toxic"].to_numpy() == 1
    totals = {r["toxic"]: r["count"] for r in known.where("toxic in (0, 1)").groupBy("toxic").count().collect()}
    clean_weight, toxic_weight = (max(1.0, totals.get(label, 0) / sample_per_label) for label in (0, 1))
    return fit_and_calibrate(features, toxic, clean_weight, toxic_weight)


def telling_features(features: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Marks the features that are clearly more or less common in toxic documents."""
    counts = [np.zeros(BUCKETS), np.zeros(BUCKETS)]
    for found, label in zip(features, toxic):
        counts[int(label)][found] += 1
    n_clean, n_toxic = max(1, int((~toxic).sum())), max(1, int(toxic.sum()))
    share = (counts[0] + counts[1]) / (n_clean + n_toxic)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / n_clean + 1 / n_toxic))
    return np.abs(counts[1] / n_toxic - counts[0] / n_clean) >= LEAST_DIFFERENCE * error


def fit_and_calibrate(
    features: list[np.ndarray],
    toxic: np.ndarray,
    clean_weight: float = 1.0,
    toxic_weight: float = 1.0,
) -> OrdinalModel:
    """Fit on all rows, and set the limit for rejecting by scores of rows that a fit has not seen.

    Each fifth of the rows is scored by a model of the other four. The limit is
    the one with the best F1 over all these scores, where each clean row stands
    for ``clean_weight`` rows and each toxic row for ``toxic_weight``; of equally
    good limits, the one that rejects least. Without toxic or clean rows, nothing is rejected.
    """
    fold = np.arange(len(features)) % FOLDS
    chance = np.zeros(len(features))
    if toxic.any() and not toxic.all():
        for held in (fold == k for k in range(FOLDS)):
            model = _fit([f for f, h in zip(features, held) if not h], toxic[~held], clean_weight / toxic_weight)
            chance[held] = model.above(np.array([model.weights[f].sum() for f, h in zip(features, held) if h]))[:, 0]
    model = _fit(features, toxic, clean_weight / toxic_weight)
    model.reject_at = best_limit(chance, toxic, clean_weight, toxic_weight)
    return model


def _fit(features: list[np.ndarray], toxic: np.ndarray, clean_odds: float) -> OrdinalModel:
    telling = telling_features(features, toxic)
    features = [f[telling[f]] for f in features]
    model = fit_ordinal(features, severity_grades(features, toxic), GRADES)
    model.clean_odds = clean_odds
    return model


def best_limit(chance: np.ndarray, toxic: np.ndarray, clean_weight: float = 1.0, toxic_weight: float = 1.0) -> float:
    """The limit with the best weighted F1, halfway between two chances that occur.

    Rows with equal chances are rejected together or not at all. Infinite where
    one of the two kinds of rows is missing.
    """
    if not toxic.any() or toxic.all():
        return math.inf
    order = np.argsort(-chance)
    last = np.flatnonzero(np.diff(chance[order], append=-1.0))
    hits, alarms = (toxic_weight * np.cumsum(toxic[order]))[last], (clean_weight * np.cumsum(~toxic[order]))[last]
    best = int(np.argmax(2 * hits / (hits + alarms + toxic_weight * toxic.sum())))
    below = chance[order[last[best + 1]]] if best + 1 < len(last) else 0.0
    return float((chance[order[last[best]]] + below) / 2)


def severity(text: Column, model: OrdinalModel) -> Column:
    """``struct(expected_severity, toxic_probability)`` of a text column."""

    @F.pandas_udf("expected_severity double, toxic_probability double")
    def score(texts: pd.Series) -> pd.DataFrame:
        sums = np.array([model.weights[word_features(t)].sum() for t in texts], dtype=np.float64)
        above = model.above(sums)
        return pd.DataFrame({"expected_severity": above.sum(axis=1), "toxic_probability": above[:, 0]})

    return score(text)


def score_toxicity(documents: DataFrame, model: OrdinalModel) -> DataFrame:
    """One row per document: ``doc_id, expected_severity, toxic_probability, toxic``.

    A null text counts as empty and gets what the thresholds alone say.
    """
    scored = documents.select("doc_id", severity(documents["text"], model).alias("s")).select("doc_id", "s.*")
    return scored.withColumn("toxic", F.col("toxic_probability") >= model.reject_at)


def drop_toxic(documents: DataFrame, model: OrdinalModel) -> DataFrame:
    """The documents that the model does not reject, with all their columns."""
    name = free_name(documents, "toxicity")
    scored = documents.withColumn(name, severity(documents["text"], model)["toxic_probability"])
    return scored.where(F.col(name) < model.reject_at).select(*documents.columns)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document, by a model of the labelled ones."""
    documents = read_documents(spark, data_dir)
    model = train_toxicity_model(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(documents, model)
