"""Large weight tables and penalty tuning."""

import math
import random

import pytest
from pyspark.sql import functions as F

from trafficlens.operators import classifier
from trafficlens.operators.scoring import TermWeights, score_text, score_with_weight_table
from trafficlens.plans import labeled
from trafficlens.plans.labeled import PENALTIES


def test_ten_thousand_weights_score_like_plain_sums(spark):
    random.seed(1)
    weights = {f"term{i}": random.uniform(-1, 1) for i in range(10_000)}
    texts = [" ".join(random.choices([*weights, "other", "Term5!"], k=random.randrange(60))) for _ in range(50)] + ["", "the"]
    posts = spark.createDataFrame(list(enumerate(texts)), "status_id long, text string")
    want = [-0.5 + math.fsum(weights.get(w.lower().strip("!"), 0) for w in t.split()) for t in texts]
    table = spark.createDataFrame([*weights.items(), (None, -0.5)], "term string, weight double").repartition(3)
    joined = {r["status_id"]: r for r in score_with_weight_table(posts, table).collect()}
    inline = {r["status_id"]: r["z"] for r in score_text(posts, "text", TermWeights(-0.5, weights)).collect()}
    for i, z in enumerate(want):
        assert joined[i]["z"] == pytest.approx(z, abs=1e-12) == inline[i]
        assert joined[i]["n_known"] == sum(w.lower().strip("!") in weights for w in texts[i].split())
        assert joined[i]["prediction"] == float(z > 0)


def test_exported_weights_score_like_the_saved_model(spark, small_dir):
    model = classifier.load_model(labeled.save_incident_model(spark, small_dir))
    scores = labeled.score_archive_exported_weights(spark, small_dir, classifier.exported_weights(model, spark))
    texts = spark.read.parquet(f"{small_dir}/statuses.parquet").where("text is not null").select("status_id", "text").dropDuplicates(["status_id"])
    both = classifier.score_with_model(model, texts).withColumnRenamed("p_incident", "p").join(scores, "status_id")
    assert both.count() == scores.count() > 500
    assert both.agg(F.max(F.abs(F.col("p") - F.col("p_incident")))).first()[0] < 1e-9


def test_penalties_are_compared_on_unseen_posts(spark, small_dir):
    rows = labeled.tune_classifier_penalty(spark, small_dir).collect()
    posts = labeled._labelled(spark, small_dir).where("split = 'train'")
    n = posts.count()
    assert [r["reg_param"] for r in rows] == PENALTIES and {r["n_posts"] for r in rows} == {n}
    best = [r for r in rows if r["best"]]
    assert len(best) == 1 and best[0]["mean_f1"] == max(r["mean_f1"] for r in rows)
    share = posts.groupBy("class").count().agg(F.max("count")).first()[0] / n
    assert best[0]["mean_f1"] > share * 2 * share / (1 + share)  # what the larger class alone gives
    folds = posts.select(classifier.fold_of(F.col("post_id"), 5).alias("f")).groupBy("f").count().collect()
    assert len(folds) == 5 and min(r["count"] for r in folds) > n / 10
