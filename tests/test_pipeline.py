"""Laws of the archive, model and incident queries, and brute-force checks."""

import os
from datetime import timedelta

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from trafficlens.operators.episodes import episodes
from trafficlens.plans import archive, labeled


def test_dedupe_laws(spark, small_dir):
    d = archive.dedupe_statuses(spark, small_dir)
    raw = spark.read.parquet(os.path.join(small_dir, "statuses.parquet"))
    assert d.count() == raw.select("status_id").distinct().count()
    assert d.agg(F.sum("n_captures")).first()[0] == raw.count()


def test_split_laws(spark, mid_dir):
    s = labeled.split_train_test(spark, mid_dir)
    ids = spark.read.parquet(os.path.join(mid_dir, "labeled_posts.parquet")).select("post_id").distinct()
    assert s.count() == ids.count() == s.select("post_id").distinct().count()
    share = s.filter("split = 'test'").count() / s.count()
    assert 0.2 < share < 0.4


def test_geocode_keeps_every_post(spark, small_dir):
    g = archive.geocode_posts(spark, small_dir)
    n_text = spark.read.parquet(os.path.join(small_dir, "statuses.parquet")).filter("text is not null") \
        .select("status_id").distinct().count()
    assert g.count() == n_text
    cov = archive.gazetteer_coverage(spark, small_dir)
    assert cov.agg(F.sum("n_matched")).first()[0] == g.filter("place_id is not null").count()


def test_geocode_prefers_street_phrase_and_longer_keys(spark):
    # Made-up gazetteer and posts for the test.
    gaz = spark.createDataFrame(
        [
            (1, "northern blvd", "Northern Boulevard", "A", 1, 40_000_000, -73_000_000),
            (2, "broadway", "Broadway", "A", 1, 40_100_000, -73_100_000),
            (3, "w 42nd st", "West 42nd Street", "A", 2, 40_200_000, -73_200_000),
            (4, " W 42nd St ", "West 42nd Street", "B", 1, 40_300_000, -73_300_000),
            (5, "42nd st", "42nd Street", "B", None, 40_400_000, -73_400_000),
        ],
        "place_id bigint, street_key string, display_name string, borough string, place_rank int, lat_e6 int, lon_e6 int",
    )
    posts = spark.createDataFrame(
        [
            (1, "Disabled truck on I 278 at Broadway traffic back to Northern Blvd delay of 2 mins"),
            (2, "Crash near Broadway and the park"),
            (3, "Stalled car on West 42 Street"),
            (4, "nothing to see"),
            (5, ""),
        ],
        "status_id bigint, clean_text string",
    )
    from trafficlens.operators.geocode import geocode

    got = {r.status_id: r.place_id for r in geocode(posts, "clean_text", gaz, carry=["status_id"]).collect()}
    assert got == {1: 1, 2: 2, 3: 4, 4: None, 5: None}


def test_weighted_f1_equals_mllib(spark, mid_dir):
    scores = labeled._fixed_model_test_scores(spark, mid_dir)
    ours = labeled.evaluate_weighted_f1(spark, mid_dir).first()
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    assert ours.weighted_f1 == pytest.approx(ev.evaluate(scores), abs=1e-12)
    assert ours.n_test == scores.count()


def test_trained_model_quality_and_weights(spark, mid_dir, tmp_path):
    model_dir = str(tmp_path / "model")
    report = labeled.training_report(spark, mid_dir, model_dir)
    pred = labeled.train_incident_classifier(spark, mid_dir, model_dir=str(tmp_path / "model2"))
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    f1 = ev.evaluate(pred)
    majority = pred.groupBy("label").count().orderBy(F.desc("count")).first()["label"]
    base = ev.evaluate(pred.withColumn("prediction", F.lit(majority)))
    assert f1 >= 0.80 and f1 > base
    assert report["n_train"] > 0 and report["n_test"] > 0

    # Exported weights reproduce the model's probabilities.
    from trafficlens.operators.classifier import exported_weights, load_model, score_with_model

    model = load_model(model_dir)
    w = exported_weights(model, spark)
    intercept = w.filter("term is null").first().weight
    weights = w.filter("term is not null")
    test = labeled._labelled(spark, mid_dir).filter("split = 'test'")
    scored = score_with_model(model, test).select("post_id", "p_incident")
    terms = labeled.with_terms(test).select("post_id", F.explode("terms").alias("term"))
    z = terms.join(weights, "term").groupBy("post_id").agg(F.sum("weight").alias("s"))
    check = scored.join(z, "post_id", "left").select(
        "p_incident", (1 / (1 + F.exp(-(F.coalesce("s", F.lit(0.0)) + intercept)))).alias("p")
    )
    assert check.filter(F.abs(F.col("p") - F.col("p_incident")) > 1e-9).count() == 0


def _brute_episodes(rows, gap=timedelta(minutes=30)):
    out = []
    by_place = {}
    for r in rows:
        by_place.setdefault(r[0], []).append(r)
    for place, rs in by_place.items():
        rs.sort(key=lambda r: (r[1], r[2], r[3]))
        cur = None
        for r in rs:
            if cur is None or r[1] - cur["end"] > gap:
                cur = {"place": place, "start": r[1], "end": r[1], "n": 0, "first": (r[2], r[3])}
                out.append(cur)
            cur["end"] = r[1]
            cur["n"] += 1
    return sorted((e["place"], e["start"], e["end"], e["n"], e["first"]) for e in out)


def test_episodes_match_brute_force(spark):
    from datetime import datetime

    base = datetime(2018, 5, 1, 0, 0, 0)
    minutes = [0, 10, 41, 71, 72, 130, 159, 160, 189, 191, 600, 600, 631]
    # Made-up incident reports for the test: two places, one with ties and hour crossings.
    rows = [(1, base + timedelta(minutes=m), i % 3, i, f"t{i}") for i, m in enumerate(minutes)]
    rows += [(2, base + timedelta(minutes=m), 0, 100 + i, f"u{i}") for i, m in enumerate([5, 50, 80, 81])]
    df = spark.createDataFrame(rows, "place_id bigint, ts timestamp, kafka_partition int, kafka_offset bigint, text string")
    got = sorted(
        (r.place_id, r.episode_start, r.episode_end, r.n_reports, (r.kafka_partition, r.kafka_offset))
        for r in episodes(df).collect()
    )
    assert got == _brute_episodes(rows)


def test_approx_posters_exact_for_small_cells(spark, mid_dir):
    est = archive.approx_distinct_posters_per_cell(spark, mid_dir)
    exact = archive._own_cells(spark, mid_dir, ["user"]).filter("user.id is not null").groupBy("cell_lat", "cell_lon") \
        .agg(F.countDistinct("user.id").alias("n"))
    joined = est.join(exact, ["cell_lat", "cell_lon"])
    assert joined.count() == exact.count()
    assert joined.filter((F.col("n") <= 100) & (F.col("n") != F.col("n_posters_est"))).count() == 0


def test_candidate_keys_come_best_first():
    from trafficlens.operators.geocode import candidate_keys

    keys = candidate_keys("Crash Main Street now", "Crash Main St")
    assert keys[:3] == ["crash main st", "main st", "st"]
    assert keys[3:] == ["crash main st now", "crash main st", "main st now", "crash main", "main st", "st now", "crash", "main", "st", "now"]
    assert candidate_keys("Crash Main Street now", None, frozenset(["main"])) == ["main st now", "main st", "main"]
    assert candidate_keys("", None) == []


def test_only_found_candidates_are_ranked(spark):
    from trafficlens.operators.geocode import look_up_keys

    # Made-up posts: one names a street, one does not, one is empty.
    posts = spark.createDataFrame([(1, "Crash on Main Street now"), (2, "nothing here"), (3, "")], "id int, t string")
    keys = spark.createDataFrame([("main st", 7)], "key_norm string, _place int")
    got = {(r["id"], r["_place"]) for r in look_up_keys(posts, "t", ["id"], keys, "key_norm").collect()}
    assert got == {(1, 7), (2, None), (3, None)}
