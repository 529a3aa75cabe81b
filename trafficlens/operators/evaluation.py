"""Classifier evaluation as aggregations.

Everything starts from the confusion counts, a handful of rows per model, so
the metrics never move predictions to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion(pred: DataFrame, label_col: str = "label", pred_col: str = "prediction") -> DataFrame:
    """(label, prediction, n_posts) for every pair that occurs."""
    return pred.groupBy(F.col(label_col).alias("label"), F.col(pred_col).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n_posts")
    )


def weighted_f1(pred: DataFrame, label_col: str = "label", pred_col: str = "prediction") -> DataFrame:
    """One row: n_test, accuracy, weighted_f1.

    Weighted F1 = sum over true classes c of (support_c / N) * 2TP / (2TP + FP + FN),
    a class with zero denominator adding 0; equal to MLlib's
    ``MulticlassClassificationEvaluator`` default metric.
    """
    conf = confusion(pred, label_col, pred_col)
    hit = F.when(F.col("label") == F.col("prediction"), F.col("n_posts")).otherwise(0)
    per_true = conf.groupBy("label").agg(F.sum("n_posts").alias("support"), F.sum(hit).alias("tp"))
    per_pred = conf.groupBy(F.col("prediction").alias("label")).agg(
        (F.sum("n_posts") - F.sum(hit)).alias("fp")
    )
    # Both sides hold one row per class.
    per_class = per_true.join(per_pred, "label", "left").fillna(0, ["fp"])
    denom = 2 * F.col("tp") + F.col("fp") + (F.col("support") - F.col("tp"))
    f1 = F.when(denom > 0, 2 * F.col("tp") / denom).otherwise(0.0)
    totals = per_class.agg(
        F.sum("support").alias("n_test"),
        F.sum("tp").alias("_tp"),
        F.sum(F.col("support") * f1).alias("_wf1"),
    )
    return totals.select(
        F.col("n_test").cast("long"),
        (F.col("_tp") / F.col("n_test")).alias("accuracy"),
        (F.col("_wf1") / F.col("n_test")).alias("weighted_f1"),
    )


def threshold_sweep(pred: DataFrame, thresholds: list[float], label_col: str = "label", p_col: str = "p_incident") -> DataFrame:
    """Precision, recall and F1 of the positive class at each threshold.

    A post is predicted positive when p > t. One pass over the predictions:
    each row counts once per threshold after map-side pre-aggregation.
    """
    ts = F.array(*[F.lit(float(t)) for t in thresholds])
    rows = pred.select(F.col(label_col).alias("y"), F.col(p_col).alias("p"), F.explode(ts).alias("threshold"))
    pos = F.col("p") > F.col("threshold")
    counts = rows.groupBy("threshold").agg(
        F.count(F.when(pos & (F.col("y") == 1.0), 1)).alias("tp"),
        F.count(F.when(pos & (F.col("y") != 1.0), 1)).alias("fp"),
        F.count(F.when(~pos & (F.col("y") == 1.0), 1)).alias("fn"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        "threshold",
        "tp",
        "fp",
        "fn",
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"),
        F.when(2 * tp + fp + fn > 0, 2 * tp / (2 * tp + fp + fn)).alias("f1"),
    )
