"""Queries over the hand-labelled training posts.

Tokenising, vocabulary, label index, the reproducible split, training and
evaluation of the incident classifier. Each function takes
``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.functions.text import clean_text_joined, regex_tokens as regex_token_expr
from trafficlens.functions.text import remove_stop_words as remove_stop_words_op
from trafficlens.functions.text import whitespace_tokens as whitespace_token_expr
from trafficlens.operators import classifier as clf
from trafficlens.operators.dedupe import first_capture
from trafficlens.operators.evaluation import confusion, threshold_sweep as sweep, weighted_f1
from trafficlens.operators.labels import distinct_posts, fit_vocabulary, index_labels, is_test, split_name, term_counts, with_terms
from trafficlens.operators.ranking import with_rank
from trafficlens.operators.scoring import score_text, score_with_weight_table
from trafficlens.plans.archive import corpus_rows
from trafficlens.session import new_work_dir, use_utc, write_new_table
from trafficlens.sources.tables import read_labeled_posts as read_labeled
from trafficlens.sources.tables import read_statuses


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return distinct_posts(read_labeled(spark, data_dir))


def read_labeled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled posts with their declared schema, every row as stored."""
    use_utc(spark)
    return read_labeled(spark, data_dir)


def whitespace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case words split at whitespace, with their number."""
    tokens = whitespace_token_expr(F.col("text"))
    return _posts(spark, data_dir).select("post_id", tokens.alias("tokens")).withColumn(
        "n_tokens", F.size("tokens").cast("int")
    )


def regex_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens (runs of ASCII letters, digits and '_')."""
    return _posts(spark, data_dir).select("post_id", regex_token_expr(F.col("text")).alias("tokens"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of word tokens per post (0 for null or empty text)."""
    return _posts(spark, data_dir).select("post_id", F.size(regex_token_expr(F.col("text"))).cast("int").alias("n_tokens"))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens without English stop words, order and repeats kept."""
    tokens = _posts(spark, data_dir).select("post_id", regex_token_expr(F.col("text")).alias("tokens"))
    return remove_stop_words_op(tokens, "tokens", "filtered").select("post_id", "filtered")


def _posts_with_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_terms(_posts(spark, data_dir).filter(F.col("text").isNotNull()))


def fit_term_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bag-of-words vocabulary of all labelled posts (size 10,000, min_df 5)."""
    return fit_vocabulary(_posts_with_terms(spark, data_dir))


def term_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary term counts per post, as (post_id, term_index, term, n)."""
    posts = _posts_with_terms(spark, data_dir)
    return term_counts(posts, fit_vocabulary(posts)).select("post_id", "term_index", "term", "n")


def index_class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class values numbered 0.0, 1.0, ... by descending number of posts."""
    return index_labels(_posts(spark, data_dir))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible ~70/30 split of posts by a hash of their id.

    Also writes the number of posts of each split as the table ``split-counts``.
    """
    split = _posts(spark, data_dir).select("post_id", split_name(F.col("post_id")).alias("split")).distinct()
    write_new_table(split.groupBy("split").agg(F.count(F.lit(1)).alias("n_posts")), "split-counts")
    return split


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = _posts(spark, data_dir).drop("timestamp")
    return posts.filter(F.col("text").isNotNull() & F.col("class").isNotNull()).withColumn(
        "split", split_name(F.col("post_id"))
    )


def featurize_labeled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary and label index fitted on training posts, applied to all posts.

    One row per (post, vocabulary term in it): post_id, split, label,
    term_index, n. The fitted steps are saved as one model, ``featurizer``, so
    that other jobs make the same features.
    """
    posts = with_terms(_labelled(spark, data_dir))
    train = posts.filter(F.col("split") == "train")
    # Both are small: the vocabulary has a fixed greatest size, the labels a row per class value.
    terms = fit_vocabulary(train).orderBy("term_index").select("term_index", "term").collect()
    classes = index_labels(train).orderBy("label").select("class", "label").collect()
    clf.save_model(
        clf.fitted_featurizer([r["term"] for r in terms], [str(r["class"]) for r in classes]),
        new_work_dir(spark, "featurizer"),
    )
    vocab = spark.createDataFrame(terms, "term_index int, term string")
    labels = F.broadcast(spark.createDataFrame(classes, "class int, label double"))
    counts = term_counts(posts, vocab)
    meta = posts.select("post_id", "split", "class").join(labels, "class", "left")
    return counts.join(meta, "post_id").select("post_id", "split", "label", "term_index", "n")


def _trained(spark: SparkSession, data_dir: str):
    posts = _labelled(spark, data_dir)
    train = posts.filter(F.col("split") == "train")
    return posts, clf.fit_classifier(train)


def save_incident_model(spark: SparkSession, data_dir: str) -> str:
    """Train the incident classifier and save it below the checkpoint root; return its folder."""
    _, trained = _trained(spark, data_dir)
    return clf.save_model(trained.model, new_work_dir(spark, "incident-model"))


def train_logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted weights per vocabulary term, plus the intercept (null term); the model is saved."""
    return clf.exported_weights(clf.load_model(save_incident_model(spark, data_dir)), spark)


PENALTIES = [0.01, 0.1, 0.3, 1.0]


def tune_classifier_penalty(spark: SparkSession, data_dir: str, penalties: list[float] = PENALTIES, folds: int = 5) -> DataFrame:
    """Compare penalties for the incident classifier by cross-validation on the training posts."""
    return clf.cross_validate(_labelled(spark, data_dir).filter(F.col("split") == "train"), penalties, folds)


def score_archive_exported_weights(spark: SparkSession, data_dir: str, weights: DataFrame | None = None) -> DataFrame:
    """Every archived post scored with an exported weight table; by default that of a newly trained classifier."""
    use_utc(spark)
    weights = weights or train_logistic_classifier(spark, data_dir)
    posts = first_capture(read_statuses(spark, data_dir).select("status_id", "text", "received_at", "captured_via"))
    return score_with_weight_table(posts.filter(F.col("text").isNotNull()), weights)


LABELS_KNOWN_UNTIL = datetime(2018, 3, 1, tzinfo=timezone.utc)


def retrain_and_promote_classifier(
    spark: SparkSession, data_dir: str, known_until: datetime = LABELS_KNOWN_UNTIL, registry: str | None = None
) -> DataFrame:
    """Retrain on all labels, and promote the new model only if it beats the one of the labels known before.

    Both models are saved. ``registry`` lists the models promoted; detectors load
    ``classifier.active_model_path`` of it. One row per model with its weighted F1 on the test posts.
    """
    registry = registry or new_work_dir(spark, "promoted-models")
    posts = _posts(spark, data_dir).filter(F.col("text").isNotNull() & F.col("class").isNotNull())
    posts = posts.withColumn("split", split_name(F.col("post_id")))
    train, test = (posts.filter(F.col("split") == s) for s in ("train", "test"))
    rows = []
    for name, known in (("current", train.filter(F.col("timestamp") < F.lit(known_until))), ("candidate", train)):
        path = clf.save_model(clf.fit_classifier(known).model, new_work_dir(spark, f"{name}-model"))
        scored = clf.score_with_model(clf.load_model(path), test)
        metrics = weighted_f1(scored.withColumn("label", F.col("class").cast("double"))).first()
        rows.append([name, known.count(), metrics["n_test"], metrics["weighted_f1"], path])
        if name == "current" or metrics["weighted_f1"] > rows[0][3]:
            clf.promote_model(spark, path, registry)
    active = clf.active_model_path(spark, registry)
    results = [(*row, path == active) for *row, path in rows]
    return spark.createDataFrame(results, "model string, n_train bigint, n_test bigint, weighted_f1 double, active boolean")


def rank_posts_to_label(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Corpus texts that nobody has labelled, those first that the classifier is least sure about."""
    model = clf.load_model(model_dir or save_incident_model(spark, data_dir))
    statuses = read_statuses(spark, data_dir).select("status_id", "created_at", "text", "lang", "received_at", "captured_via")
    texts = corpus_rows(statuses).filter(F.col("text") != "").groupBy("text").agg(F.count(F.lit(1)).alias("n_posts"))
    labelled = _posts(spark, data_dir).filter(F.col("class").isNotNull()).select(clean_text_joined(F.col("text")).alias("text"))
    scored = clf.score_with_model(model, texts.join(labelled, "text", "left_anti")).drop("prediction")
    ranked = with_rank(scored.withColumn("unsure", F.abs(F.col("p_incident") - 0.5)), [F.col("unsure"), F.col("text")])
    return ranked.select("text", "n_posts", "p_incident", "rank")


REPORT_SCHEMA = (
    "n_train long, n_test long, weighted_f1 double, accuracy double, "
    "top_positive array<struct<post_id: long, text: string, class: int, p_incident: double>>, model_dir string"
)


def _train_and_report(spark: SparkSession, data_dir: str, model_dir: str) -> tuple[DataFrame, dict]:
    posts, trained = _trained(spark, data_dir)
    clf.save_model(trained.model, model_dir)
    scored = trained.score(posts.filter(F.col("split") == "test")).withColumn("label", F.col("class").cast("double"))
    scored = write_new_table(scored, "test-scores")
    metrics = weighted_f1(scored).first().asDict()
    top = scored.filter(F.col("prediction") == 1.0).orderBy(F.col("p_incident").desc(), F.col("post_id").asc())
    report = {
        "n_train": posts.filter(F.col("split") == "train").count(),
        "n_test": scored.count(),
        "weighted_f1": metrics["weighted_f1"],
        "accuracy": metrics["accuracy"],
        "top_positive": [r.asDict() for r in top.limit(10).select("post_id", "text", "class", "p_incident").collect()],
        "model_dir": model_dir,
    }
    write_new_table(spark.createDataFrame([report], REPORT_SCHEMA), "training-report")
    return scored, report


def train_incident_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train, save and score the held-out split.

    Saves the fitted pipeline (featurizer + classifier) as one model under
    ``model_dir`` (default: a new folder below the checkpoint root), writes
    what ``training_report`` returns as the table ``training-report``, and
    returns one row per test post: post_id, label, p_incident, prediction.
    """
    scored, _ = _train_and_report(spark, data_dir, model_dir or new_work_dir(spark, "incident-model"))
    return scored.select("post_id", "label", "p_incident", "prediction")


def training_report(spark: SparkSession, data_dir: str, model_dir: str) -> dict:
    """Train and save the model; return row counts, test F1 and the top 10 positives."""
    return _train_and_report(spark, data_dir, model_dir)[1]


def _fixed_model_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    test = _labelled(spark, data_dir).filter(F.col("split") == "test")
    return score_text(test, "text").withColumn("label", F.col("class").cast("double"))


def evaluate_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted F1 and accuracy of the fixed model on held-out posts."""
    return weighted_f1(_fixed_model_test_scores(spark, data_dir))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out posts per (true label, predicted label)."""
    return confusion(_fixed_model_test_scores(spark, data_dir))


def top_confident_predictions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k held-out posts most confidently predicted to report an incident."""
    order = [F.col("p_incident").desc(), F.col("post_id").asc()]
    top = _fixed_model_test_scores(spark, data_dir).filter(F.col("prediction") == 1.0).orderBy(*order).limit(k)
    # At most k rows remain, so the ranking window is tiny.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "post_id",
        "text",
        "class",
        "p_incident",
    )


THRESHOLDS = [k / 20 for k in range(1, 20)]


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision / recall / F1 on held-out posts at thresholds 0.05 .. 0.95."""
    return sweep(_fixed_model_test_scores(spark, data_dir), THRESHOLDS)


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts labelled with both classes, for review before training."""
    posts = _posts(spark, data_dir).filter(F.col("text").isNotNull())
    per_text = posts.groupBy("text").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count(F.when(F.col("class") == 1, 1)).alias("n_class1"),
        F.count(F.when(F.col("class") == 0, 1)).alias("n_class0"),
    )
    return per_text.filter((F.col("n_class1") > 0) & (F.col("n_class0") > 0))


def test_post_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(spark, data_dir).filter(is_test(F.col("post_id"))).select("post_id").distinct()


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views; tests compare the
# queries above with them.

SPLIT_TRAIN_TEST_SQL = """
SELECT DISTINCT post_id,
       CASE WHEN substr(md5('100:' || CAST(post_id AS VARCHAR)), 1, 4) >= 'b333' THEN 'test' ELSE 'train' END AS split
FROM labeled_posts
"""

INDEX_CLASS_LABELS_SQL = """
WITH c AS (SELECT class, count(*) AS n_posts FROM (SELECT DISTINCT * FROM labeled_posts) WHERE class IS NOT NULL GROUP BY class)
SELECT class, CAST(row_number() OVER (ORDER BY n_posts DESC, CAST(class AS VARCHAR)) - 1 AS DOUBLE) AS label, n_posts FROM c
"""

TOKEN_COUNTS_SQL = """
SELECT post_id, CAST(len(regexp_extract_all(lower(coalesce(text, '')), '[a-z0-9_]+')) AS INTEGER) AS n_tokens
FROM (SELECT DISTINCT post_id, text FROM labeled_posts)
"""

CONFLICTING_LABELS_SQL = """
WITH p AS (SELECT DISTINCT post_id, text, class FROM labeled_posts WHERE text IS NOT NULL)
SELECT text, count(*) AS n_posts, count(*) FILTER (WHERE class = 1) AS n_class1, count(*) FILTER (WHERE class = 0) AS n_class0
FROM p GROUP BY text
HAVING count(*) FILTER (WHERE class = 1) > 0 AND count(*) FILTER (WHERE class = 0) > 0
"""

_CLEAN_RE = r"(@[A-Za-z0-9]+)|([^0-9A-Za-z \t])|(\w+://\S+)|(^RT )"

_FIXED_TEST_SCORES_SQL = f"""
WITH p AS (SELECT DISTINCT post_id, text, class FROM labeled_posts
           WHERE text IS NOT NULL AND class IS NOT NULL
             AND substr(md5('100:' || CAST(post_id AS VARCHAR)), 1, 4) >= 'b333'),
t AS (SELECT *, regexp_extract_all(lower(trim(regexp_replace(regexp_replace(text, '{_CLEAN_RE}', ' ', 'g'),
                                                        '[ \\t]+', ' ', 'g'))), '[a-z0-9_]+') AS tok FROM p),
z AS (SELECT *, -1.25 + 1.5 * len(list_filter(tok, lambda x: x = 'accident')) + 1.0 * len(list_filter(tok, lambda x: x = 'disabled'))
                + 1.0 * len(list_filter(tok, lambda x: x = 'delays')) + 0.5 * len(list_filter(tok, lambda x: x = 'traffic'))
                - 2.0 * len(list_filter(tok, lambda x: x = 'web')) - 1.0 * len(list_filter(tok, lambda x: x = 'sunset')) AS z FROM t)
SELECT post_id, text, class, CAST(class AS DOUBLE) AS label, 1.0 / (1.0 + exp(-z)) AS p_incident,
       CASE WHEN 1.0 / (1.0 + exp(-z)) > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
FROM z
"""

CONFUSION_COUNTS_SQL = f"""
SELECT label, prediction, count(*) AS n_posts FROM ({_FIXED_TEST_SCORES_SQL}) GROUP BY label, prediction
"""

EVALUATE_WEIGHTED_F1_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL}),
k AS (
  SELECT l.label,
         sum(n_posts) AS support,
         sum(n_posts) FILTER (WHERE prediction = l.label) AS tp
  FROM c l GROUP BY l.label
),
f AS (
  SELECT k.label, k.support, coalesce(k.tp, 0) AS tp,
         coalesce((SELECT sum(n_posts) FROM c WHERE c.prediction = k.label AND c.label <> k.label), 0) AS fp
  FROM k
)
SELECT CAST(sum(support) AS BIGINT) AS n_test,
       sum(tp) / sum(support) AS accuracy,
       sum(support * CASE WHEN 2 * tp + fp + (support - tp) > 0 THEN 2.0 * tp / (2 * tp + fp + (support - tp)) ELSE 0 END)
         / sum(support) AS weighted_f1
FROM f
"""

TOP_CONFIDENT_PREDICTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY p_incident DESC, post_id) AS INTEGER) AS rank, post_id, text, class, p_incident
FROM ({_FIXED_TEST_SCORES_SQL}) WHERE prediction = 1.0
ORDER BY p_incident DESC, post_id LIMIT 10
"""

THRESHOLD_SWEEP_SQL = f"""
WITH s AS ({_FIXED_TEST_SCORES_SQL}),
t AS (SELECT range / 20.0 AS threshold FROM range(1, 20)),
c AS (
  SELECT t.threshold,
         count(*) FILTER (WHERE s.p_incident > t.threshold AND s.label = 1.0) AS tp,
         count(*) FILTER (WHERE s.p_incident > t.threshold AND s.label <> 1.0) AS fp,
         count(*) FILTER (WHERE s.p_incident <= t.threshold AND s.label = 1.0) AS fn
  FROM t JOIN s ON true GROUP BY t.threshold
)
SELECT threshold, tp, fp, fn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""
