"""Queries that write tables: what they return can be read back from the work folder."""

from trafficlens.operators.classifier import load_model
from trafficlens.plans import archive, corpus, labeled, messages, streams
from trafficlens.session import checkpoint_root


def _written(spark, name):
    root = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/{name}-????????????")
    return {str(f.getPath()) for f in root.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(root) or []}


def _run(spark, query, data_dir, name):
    before = _written(spark, name)
    result = query(spark, data_dir)
    (path,) = _written(spark, name) - before
    return result, path


def test_archive_holds_each_status_once(spark, small_dir):
    result, path = _run(spark, archive.dedupe_statuses, small_dir, "archive")
    assert result.count() == spark.read.parquet(path).select("status_id").distinct().count() > 0


def test_corpus_snapshot(spark, small_dir):
    result, path = _run(spark, corpus.collect_traffic_corpus, small_dir, "corpus")
    assert result.columns == ["status_id", "text", "ts"]
    assert result.count() == spark.read.parquet(path).count() > 0


def test_messages_are_json_lines(spark, small_dir):
    result, path = _run(spark, archive.publish_clean_messages, small_dir, "message-lines")
    lines = spark.read.text(path)
    assert sorted(r[0] for r in lines.collect()) == sorted(r.message for r in result.collect())


def test_rejected_records_go_to_quarantine(spark, small_dir):
    result, path = _run(spark, messages.validate_raw_statuses, small_dir, "quarantine")
    kept = spark.read.parquet(path)
    key = ["kafka_partition", "kafka_offset", "reject_reason"]
    assert sorted(kept.select(key).collect()) == sorted(result.where("not valid").select(key).collect())
    assert kept.where("reject_reason is null or value is null").isEmpty()


def test_split_counts(spark, small_dir):
    result, path = _run(spark, labeled.split_train_test, small_dir, "split-counts")
    counts = {r["split"]: r["count"] for r in result.groupBy("split").count().collect()}
    assert {r["split"]: r["n_posts"] for r in spark.read.parquet(path).collect()} == counts


def test_saved_featurizer_makes_the_same_features(spark, mid_dir):
    result, path = _run(spark, labeled.featurize_labeled_posts, mid_dir, "featurizer")
    posts = labeled._labelled(spark, mid_dir)
    rows = load_model(path).transform(posts).select("post_id", "label", "features").collect()
    want = {(r.post_id, r.label, int(i)): n for r in rows for i, n in zip(r.features.indices, r.features.values)}
    assert {(r.post_id, r.label, r.term_index): r.n for r in result.collect()} == want
    assert "features" in load_model(path).transform(posts.select("text")).columns


def test_training_writes_its_report(spark, mid_dir):
    result, path = _run(spark, labeled.train_incident_classifier, mid_dir, "training-report")
    report = spark.read.parquet(path).first()
    assert report.n_test == result.count() and report.n_train > report.n_test and report.weighted_f1 >= 0.8
    best = sorted(((-r.p_incident, r.post_id) for r in result.where("prediction = 1").collect()))[:10]
    assert [(-r.p_incident, r.post_id) for r in report.top_positive] == best


def test_detector_with_the_saved_model_finds_what_the_model_predicts(spark, mid_dir):
    model_dir = labeled.save_incident_model(spark, mid_dir)
    found = streams.detect_incidents_trained_model(spark, mid_dir, model_dir).collect()
    scores = streams.score_messages_with_saved_model(spark, mid_dir, model_dir).where("prediction = 1").collect()
    key = lambda r: (r.kafka_partition, r.kafka_offset, r.p_incident)
    assert sorted(map(key, found)) == sorted(map(key, scores)) and len(found) > 0
    assert any(r.place_id is not None for r in found)
