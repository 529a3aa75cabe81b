"""The bag-of-words logistic-regression incident classifier (MLlib).

The featurizer and the classifier are one ``PipelineModel``:

    clean text (SQLTransformer) -> RegexTokenizer(\\W) -> StopWordsRemover
      -> CountVectorizerModel (fitted vocabulary) -> LogisticRegression

It is fitted once on the training split, saved, and loaded by the batch and
streaming detectors, which then apply it with ``transform`` (no retraining at
start-up). Training aggregates gradients on executors (``treeAggregate``).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, RegexTokenizer, SQLTransformer, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.text import CLEAN_PATTERN, stop_words_remover
from trafficlens.operators.evaluation import weighted_f1
from trafficlens.operators.labels import MIN_DOC_FREQ, VOCAB_SIZE, fit_vocabulary, with_terms
from trafficlens.session import list_folder, path_exists, write_new_table

REG_PARAM = 0.3
MAX_ITER = 20

_CLEAN_SQL = (
    "SELECT *, trim(regexp_replace(regexp_replace(coalesce(text, ''), r'"
    + CLEAN_PATTERN
    + "', ' '), r'[ \\t]+', ' ')) AS clean_text FROM __THIS__"
)


def featurizer_stages(vocabulary_terms: list[str]) -> list:
    """Stages turning a ``text`` column into sparse raw term counts ``features``."""
    return [
        SQLTransformer(statement=_CLEAN_SQL),
        RegexTokenizer(inputCol="clean_text", outputCol="words", pattern="\\W", gaps=True, minTokenLength=1),
        stop_words_remover("words", "filtered"),
        CountVectorizerModel.from_vocabulary(vocabulary_terms, inputCol="filtered", outputCol="features"),
    ]


def fitted_featurizer(vocabulary_terms: list[str], classes: list[str]) -> PipelineModel:
    """Features from ``text`` and, where there is a ``class`` column, its number in ``label``."""
    index = StringIndexerModel.from_labels(classes, inputCol="class", outputCol="label", handleInvalid="keep")
    return PipelineModel(stages=[*featurizer_stages(vocabulary_terms), index])


@dataclass
class TrainedClassifier:
    model: PipelineModel
    vocabulary: DataFrame  # term_index, term, doc_freq, total_count

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``p_incident`` and ``prediction`` to a frame with a ``text`` column."""
        return score_with_model(self.model, df)


def fold_of(key: Column, folds: int) -> Column:
    """A fold number that depends on the post's own id only."""
    return F.pmod(F.xxhash64(F.lit("fold"), key), F.lit(folds)).cast("int")


def cross_validate(
    posts: DataFrame,
    penalties: list[float],
    folds: int = 5,
    positive_class: int = 1,
    key: str = "post_id",
    parallelism: int = 4,
) -> DataFrame:
    """Compare L2 penalties by weighted F1 on posts that a fit has not seen.

    For each fold, vocabulary and classifier are fitted on the other folds; the
    penalties share the fold's features and are fitted side by side. Returns
    ``reg_param``, ``n_posts`` (scored over all folds), ``mean_f1`` and ``best``,
    which marks the highest mean, or the largest penalty among equals. Folds
    without posts are left out.
    """
    spark = posts.sparkSession
    posts = posts.withColumn("fold", fold_of(F.col(key), folds)).withColumn("incident", (F.col("class") == positive_class).cast("double"))
    posts = write_new_table(posts.select(key, "text", "class", "fold", "incident"), "folds")
    found: dict[float, list[tuple[int, float]]] = {p: [] for p in penalties}

    def judge(features: DataFrame, fold: int, penalty: float) -> None:
        model = logistic_regression(penalty).fit(features.where(F.col("fold") != fold))
        scored = model.transform(features.where(F.col("fold") == fold)).select("incident", "prediction")
        row = weighted_f1(scored, "incident").first()
        found[penalty].append((row["n_test"], row["weighted_f1"]))

    for fold in range(folds):
        if posts.where(F.col("fold") == fold).isEmpty():
            continue
        vocabulary = fit_vocabulary(with_terms(posts.where(F.col("fold") != fold)), key=key)
        terms = [r["term"] for r in vocabulary.orderBy("term_index").select("term").collect()]  # a vocabulary's greatest size at most
        features = PipelineModel(stages=featurizer_stages(terms)).transform(posts).select("fold", "incident", "features").persist()
        with ThreadPoolExecutor(parallelism) as pool:
            list(pool.map(lambda p: judge(features, fold, p), penalties))
        features.unpersist()
    rows = [(p, sum(n for n, _ in f), sum(v for _, v in f) / max(1, len(f))) for p, f in found.items()]
    best = max(rows, key=lambda r: (r[2], r[0]), default=None)
    return spark.createDataFrame([(*r, r is best) for r in rows], "reg_param double, n_posts bigint, mean_f1 double, best boolean")


def logistic_regression(penalty: float = REG_PARAM) -> LogisticRegression:
    return LogisticRegression(
        featuresCol="features",
        labelCol="incident",
        maxIter=MAX_ITER,
        regParam=penalty,
        elasticNetParam=0.0,
        standardization=True,
    )


def score_with_model(model: PipelineModel, df: DataFrame) -> DataFrame:
    out = model.transform(df)
    keep = [c for c in df.columns] + ["p_incident", "prediction"]
    return out.withColumn("p_incident", vector_to_array("probability")[1]).select(*keep)


def fit_classifier(
    train_posts: DataFrame,
    positive_class: int = 1,
    vocab_size: int = VOCAB_SIZE,
    min_df: int = MIN_DOC_FREQ,
    key: str = "post_id",
) -> TrainedClassifier:
    """Fit vocabulary and L2 logistic regression on training posts.

    ``train_posts`` needs ``key``, ``text`` and ``class``. The target is
    ``class == positive_class``, so the positive class never depends on which
    class is more frequent.
    """
    vocabulary = fit_vocabulary(with_terms(train_posts), size=vocab_size, min_df=min_df, key=key)
    # Bounded by vocab_size; this list becomes the CountVectorizerModel.
    terms = [r["term"] for r in vocabulary.orderBy("term_index").select("term").collect()]
    stages = featurizer_stages(terms)
    featurized = PipelineModel(stages=stages).transform(
        train_posts.withColumn("incident", (F.col("class") == positive_class).cast("double"))
    )
    lr_model = logistic_regression().fit(featurized)
    return TrainedClassifier(PipelineModel(stages=stages + [lr_model]), vocabulary)


def exported_weights(model: PipelineModel, spark) -> DataFrame:
    """(term, weight) per vocabulary term plus (null, intercept).

    Weights apply to raw (unstandardised) counts. Bounded by the vocabulary size.
    """
    cv = model.stages[3]
    lr = model.stages[-1]
    coefs = lr.coefficients.toArray().tolist()
    rows = [(t, float(w)) for t, w in zip(cv.vocabulary, coefs)] + [(None, float(lr.intercept))]
    return spark.createDataFrame(rows, "term string, weight double")


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def promote_model(spark: SparkSession, model_path: str, registry: str) -> None:
    """Make a saved model the one that detectors load from now on.

    A promotion adds an entry and never changes an earlier one, so there is a
    complete model to load at every moment.
    """
    number = max((int(n.split("=")[1]) for n in list_folder(spark, registry)), default=0) + 1
    spark.createDataFrame([(model_path,)], "model_path string").coalesce(1).write.parquet(f"{registry}/promotion={number}")


def active_model_path(spark: SparkSession, registry: str) -> str | None:
    """The folder of the model promoted last, or None."""
    for number in sorted((int(n.split("=")[1]) for n in list_folder(spark, registry)), reverse=True):
        if path_exists(spark, f"{registry}/promotion={number}/_SUCCESS"):
            return spark.read.parquet(f"{registry}/promotion={number}").first()["model_path"]
    return None
