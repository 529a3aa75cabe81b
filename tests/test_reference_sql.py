"""Queries compared with their DuckDB reference statements at sf0.01."""

import math
import os

import duckdb
import pytest

from trafficlens.plans import archive, labeled

CASES = {
    "clean_text_spaced": (archive.clean_text_spaced, archive.CLEAN_TEXT_SPACED_SQL),
    "clean_text_joined": (archive.clean_text_joined, archive.CLEAN_TEXT_JOINED_SQL),
    "score_posts_fixed_weights": (archive.score_posts_fixed_weights, archive.SCORE_POSTS_FIXED_WEIGHTS_SQL),
    "score_histogram": (archive.score_histogram, archive.SCORE_HISTOGRAM_SQL),
    "collapse_reposts": (archive.collapse_reposts, archive.COLLAPSE_REPOSTS_SQL),
    "keyword_search_posts": (archive.keyword_search_posts, archive.KEYWORD_SEARCH_POSTS_SQL),
    "heat_map_own_coordinates": (archive.heat_map_own_coordinates, archive.HEAT_MAP_OWN_COORDINATES_SQL),
    "delivery_lag_profile": (archive.delivery_lag_profile, archive.DELIVERY_LAG_PROFILE_SQL),
    "split_train_test": (labeled.split_train_test, labeled.SPLIT_TRAIN_TEST_SQL),
    "index_class_labels": (labeled.index_class_labels, labeled.INDEX_CLASS_LABELS_SQL),
    "token_counts": (labeled.token_counts, labeled.TOKEN_COUNTS_SQL),
    "conflicting_labels": (labeled.conflicting_labels, labeled.CONFLICTING_LABELS_SQL),
    "confusion_counts": (labeled.confusion_counts, labeled.CONFUSION_COUNTS_SQL),
    "evaluate_weighted_f1": (labeled.evaluate_weighted_f1, labeled.EVALUATE_WEIGHTED_F1_SQL),
    "top_confident_predictions": (labeled.top_confident_predictions, labeled.TOP_CONFIDENT_PREDICTIONS_SQL),
    "threshold_sweep": (labeled.threshold_sweep, labeled.THRESHOLD_SWEEP_SQL),
}

TABLES = ["statuses", "status_messages", "labeled_posts", "gazetteer"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat() if hasattr(v, "tzinfo") else v.isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_root, 'sf0.01', t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, duck, data_root, name):
    query, sql = CASES[name]
    ours = query(spark, os.path.join(data_root, "sf0.01"))
    theirs = duck.sql(sql).fetchall()
    assert _rows(ours.collect()) == _rows(theirs)
