"""Queries over the status archive: cleaning, search, addresses, geocoding,
scores and archive profiles. Each takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.address import (
    ADDRESS_FIELDS,
    abbreviate_directions as directions_expr,
    abbreviate_street_types as types_expr,
    add_ordinal,
    parse_address,
    with_standardized,
)
from trafficlens.functions.geo import cell, own_point, to_e6
from trafficlens.functions.text import (
    all_terms_match,
    clean_text_joined as joined_expr,
    clean_text_spaced as spaced_expr,
    keyword_tokens,
)
from trafficlens.functions.timestamps import parse_service_time
from trafficlens.operators.dedupe import first_capture
from trafficlens.operators.geocode import geocode, geocode_misspelt, normalize_key
from trafficlens.operators.labels import fit_vocabulary, with_terms, distinct_posts
from trafficlens.operators.nearest import nearest_place
from trafficlens.operators.scoring import score_text
from trafficlens.session import new_work_dir, small_side, use_utc, write_new_table
from trafficlens.sources.tables import read_gazetteer, read_labeled_posts, read_statuses

# The 13 phrases of the live incident feed: 'traffic nyc' and every pair of
# an incident hashtag with a city hashtag.
TRACKED_PHRASES = [["traffic", "nyc"]] + [
    [event, place]
    for event in ["#traffic", "#accident", "#roadblock"]
    for place in ["#nyc", "#ny", "#newyork", "#newyorkcity"]
]
# The followed road-alerts account.
FOLLOWED_USER_IDS = [3309417211]
TRACKED_LANGS = ["en"]

CORPUS_QUERY = "traffic nyc"
CORPUS_LANG = "en"


def _statuses(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    use_utc(spark)
    return read_statuses(spark, data_dir).select(*cols)


def _one_per_status(spark: SparkSession, data_dir: str, cols: list[str], text_required: bool = False) -> DataFrame:
    base = ["status_id", "received_at", "captured_via"]
    # Captures of one status can differ, so the kept one is chosen before any filter.
    df = first_capture(_statuses(spark, data_dir, base + [c for c in cols if c not in base]))
    return df.filter(F.col("text").isNotNull()) if text_required else df


# ---------------------------------------------------------------- cleaning


def clean_text_spaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text for publishing and scoring (matches become spaces)."""
    s = _one_per_status(spark, data_dir, ["text"])
    return s.select("status_id", spaced_expr(F.col("text")).alias("clean_text"))


def clean_text_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text for the training corpus (matches deleted)."""
    s = _one_per_status(spark, data_dir, ["text"])
    return s.select("status_id", joined_expr(F.col("text")).alias("clean_text"))


def normalize_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service post-time strings as UTC timestamps (null when unparseable)."""
    s = _one_per_status(spark, data_dir, ["created_at"])
    return s.select("status_id", parse_service_time(F.col("created_at")).alias("created_ts"))


def dedupe_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive with one row per status (its first capture) and capture counts."""
    use_utc(spark)
    return write_new_table(first_capture(read_statuses(spark, data_dir), with_counts=True), "archive")


def collapse_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reposts grouped under the post they repeat.

    Reposts are counted per (original, reposter) first, so an original
    reposted by a third of all accounts spreads over many tasks; the
    per-original merge then pre-aggregates map side.
    """
    s = _one_per_status(spark, data_dir, ["repost_of_id", "user"])
    reposts = s.filter(F.col("repost_of_id").isNotNull()).select(
        F.col("repost_of_id").alias("original_id"), F.col("user.id").alias("user_id")
    )
    per_pair = reposts.groupBy("original_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    per_original = per_pair.groupBy("original_id").agg(
        F.sum("n").alias("n_reposts"), F.count("user_id").alias("n_reposters")
    )
    ids = _statuses(spark, data_dir, ["status_id"]).distinct().withColumnRenamed("status_id", "original_id")
    present = ids.withColumn("original_in_archive", F.lit(True))
    return per_original.join(present, "original_id", "left").select(
        "original_id",
        F.col("n_reposts").cast("long"),
        F.col("n_reposters").cast("long"),
        F.coalesce("original_in_archive", F.lit(False)).alias("original_in_archive"),
    )


# ---------------------------------------------------------------- search


def search_posts(statuses: DataFrame, query: str, lang: str, since: datetime | None = None) -> DataFrame:
    """Statuses in ``lang`` whose raw text holds every query term (any order), posted at ``since`` or later.

    Captures of one status can differ, so the first one is kept before the
    filter looks at it.
    """
    terms = query.split()
    tokens = keyword_tokens(F.col("text"))
    matches = (F.col("lang") == lang) & F.col("text").isNotNull() & all_terms_match(tokens, terms)
    if since is not None:
        matches = matches & (parse_service_time(F.col("created_at")) >= F.lit(since))
    return first_capture(statuses).filter(matches)


def keyword_search_posts(
    spark: SparkSession, data_dir: str, query: str = CORPUS_QUERY, lang: str = CORPUS_LANG, since: datetime | None = None
) -> DataFrame:
    """Statuses matching all terms of a query, by default the corpus query in English."""
    s = _statuses(spark, data_dir, ["status_id", "created_at", "text", "lang", "received_at", "captured_via"])
    return search_posts(s, query, lang, since).select("status_id", "created_at", "text")


def track_follow_flags(
    statuses: DataFrame,
    phrases: list[list[str]] = TRACKED_PHRASES,
    user_ids: list[int] = FOLLOWED_USER_IDS,
    langs: list[str] = TRACKED_LANGS,
) -> DataFrame:
    """Add by_phrase / by_account and keep statuses of the live feed filter.

    A status passes in one of the languages if its text holds all terms of a
    phrase, or if one of the accounts wrote it.
    """
    tokens = keyword_tokens(F.col("text"))
    by_phrase = F.lit(False)
    for phrase in phrases:
        by_phrase = by_phrase | all_terms_match(tokens, phrase)
    by_phrase = F.coalesce(by_phrase, F.lit(False))
    by_account = F.coalesce(F.col("user.id").isin(user_ids), F.lit(False))
    flagged = statuses.withColumn("by_phrase", by_phrase).withColumn("by_account", by_account)
    return flagged.filter(F.col("lang").isin(langs) & (F.col("by_phrase") | F.col("by_account")))


def track_follow_filter(
    spark: SparkSession,
    data_dir: str,
    phrases: list[list[str]] = TRACKED_PHRASES,
    user_ids: list[int] = FOLLOWED_USER_IDS,
    langs: list[str] = TRACKED_LANGS,
) -> DataFrame:
    """Statuses matching a tracked phrase or written by a followed account; by default those of the live feed."""
    s = _statuses(spark, data_dir, ["status_id", "text", "lang", "user", "received_at", "captured_via"])
    return track_follow_flags(first_capture(s), phrases, user_ids, langs).select("status_id", "by_phrase", "by_account")


def tracked_phrase_yield(
    spark: SparkSession, data_dir: str, phrases: list[list[str]] = TRACKED_PHRASES, lang: str = TRACKED_LANGS[0]
) -> DataFrame:
    """How many posts and incidents each tracked phrase brings in, and how many posts no other phrase does.

    Each text is searched once for all phrases; only phrases that match give rows.
    """
    s = _one_per_status(spark, data_dir, ["text", "lang"], text_required=True).filter(F.col("lang") == lang)
    tokens = s.select("text", keyword_tokens(F.col("text")).alias("tokens"))
    names = [" ".join(p) for p in phrases]
    hits = F.array_compact(F.array(*[F.when(all_terms_match(F.col("tokens"), p), F.lit(n)) for n, p in zip(names, phrases)]))
    posts = score_text(tokens.withColumn("hits", hits).filter(F.size("hits") > 0), "text")
    per_phrase = posts.select(F.explode("hits").alias("phrase"), F.size("hits").alias("n_hits"), "prediction").groupBy("phrase").agg(
        F.count(F.lit(1)).alias("n_statuses"),
        F.count_if(F.col("n_hits") == 1).alias("n_only"),
        F.count_if(F.col("prediction") == 1.0).alias("n_incidents"),
    )
    every = spark.createDataFrame([(n,) for n in dict.fromkeys(names)], "phrase string")
    return every.join(per_phrase, "phrase", "left").fillna(0)


def corpus_rows(statuses: DataFrame, query: str = CORPUS_QUERY, lang: str = CORPUS_LANG) -> DataFrame:
    """Corpus documents: matching statuses with joined-cleaned text and UTC time."""
    hits = search_posts(statuses, query, lang)
    return hits.select(
        "status_id",
        joined_expr(F.col("text")).alias("text"),
        parse_service_time(F.col("created_at")).alias("ts"),
    )


# ---------------------------------------------------------------- messages


def _message_json(fields: dict) -> F.Column:
    return F.to_json(F.struct(*[c.alias(k) for k, c in fields.items()]), {"ignoreNullFields": "false"})


def publish_clean_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cleaned posts {text, created_at, geo, coordinates} as files of JSON lines.

    Returns the messages with the status each one stands for.
    """
    s = _one_per_status(spark, data_dir, ["text", "created_at", "geo", "coordinates"], text_required=True)
    msg = _message_json(
        {
            "text": spaced_expr(F.col("text")),
            "created_at": F.col("created_at"),
            "geo": F.col("geo"),
            "coordinates": F.col("coordinates"),
        }
    )
    messages = write_new_table(s.select("status_id", msg.alias("message")), "messages")
    messages.select("message").write.text(new_work_dir(spark, "message-lines"))
    return messages


def publish_v1_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older-shape messages {text, location, created_at} as JSON."""
    s = _one_per_status(spark, data_dir, ["text", "created_at", "user"], text_required=True)
    msg = _message_json(
        {"text": spaced_expr(F.col("text")), "location": F.col("user.location"), "created_at": F.col("created_at")}
    )
    return s.select("status_id", msg.alias("message"))


# ---------------------------------------------------------------- addresses


def _addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _one_per_status(spark, data_dir, ["text"], text_required=True)
    return s.select("status_id", parse_address(spaced_expr(F.col("text"))).alias("a"))


def extract_street_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """House, street name and type, unit and remainder of each post's cleaned text."""
    return _addresses(spark, data_dir).select("status_id", *[F.col(f"a.{f}").alias(f) for f in ADDRESS_FIELDS])


def extract_addresses_skip_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gazetteer display names parsed as streets (no house number sought)."""
    g = read_gazetteer(spark, data_dir)
    a = g.select("place_id", parse_address(F.col("display_name"), skip_house=True).alias("a"))
    return a.select("place_id", *[F.col(f"a.{f}").alias(f) for f in ADDRESS_FIELDS])


def _street_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return _addresses(spark, data_dir).select("status_id", F.col("a.street_full").alias("street_full")).filter(
        F.col("street_full").isNotNull()
    )


def ordinal_street_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street phrases with the ordinal suffix added to a bare street number."""
    return _street_full(spark, data_dir).withColumn("after_ordinal", add_ordinal(F.col("street_full")))


def abbreviate_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street phrases with compass words before a number shortened."""
    return _street_full(spark, data_dir).withColumn("after_direction", directions_expr(F.col("street_full")))


def abbreviate_street_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street phrases with a final long street type shortened."""
    return _street_full(spark, data_dir).withColumn("after_type", types_expr(F.col("street_full")))


def standardize_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three standardisation steps chained on each street phrase."""
    return with_standardized(_street_full(spark, data_dir), "street_full")


def gazetteer_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each display name standardises to its gazetteer key."""
    g = read_gazetteer(spark, data_dir).select("place_id", "display_name", "street_key")
    std = with_standardized(g, "display_name", all_tokens=True)
    return std.select(
        "place_id",
        F.lower(F.col("standardized")).alias("standardized"),
        normalize_key(F.col("street_key")).alias("key_norm"),
    ).join(g.select("place_id", "street_key"), "place_id").select(
        "place_id",
        "standardized",
        "key_norm",
        (F.col("standardized") == F.col("key_norm")).alias("matches"),
        (F.col("street_key") != F.col("key_norm")).alias("key_dirty"),
    )


# ---------------------------------------------------------------- geocoding


def _geocoded(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _one_per_status(spark, data_dir, ["text"], text_required=True)
    posts = s.select("status_id", spaced_expr(F.col("text")).alias("clean_text"))
    return geocode(posts, "clean_text", read_gazetteer(spark, data_dir), carry=["status_id"])


def geocode_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's gazetteer match: key, place and position, null on a miss."""
    return _geocoded(spark, data_dir).select("status_id", "matched_key", "place_id", "lat_e6", "lon_e6")


def geocode_misspelt_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts without an exact match, placed by a street name with one slip in it."""
    places = read_gazetteer(spark, data_dir)
    posts = _one_per_status(spark, data_dir, ["text"], text_required=True).select("status_id", spaced_expr(F.col("text")).alias("clean_text"))
    missed = geocode(posts, "clean_text", places, carry=["status_id", "clean_text"]).filter(F.col("place_id").isNull())
    found = geocode_misspelt(missed, "clean_text", places, "status_id")
    return found.join(small_side(places.select("place_id", "lat_e6", "lon_e6")), "place_id", "left").select(
        "status_id", "written", "matched_key", "place_id", "lat_e6", "lon_e6"
    )


def geocode_ambiguous_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose best street key names places in more than one borough, for review of the gazetteer."""
    keys = read_gazetteer(spark, data_dir).groupBy(normalize_key(F.col("street_key")).alias("matched_key")).agg(
        F.count(F.lit(1)).alias("n_places"), F.sort_array(F.collect_set("borough")).alias("boroughs")
    )
    matched = _geocoded(spark, data_dir).filter(F.col("place_id").isNotNull())
    listed = matched.join(small_side(keys.filter(F.size("boroughs") > 1)), "matched_key")
    return listed.select("status_id", "matched_key", "place_id", "n_places", "boroughs")


def gazetteer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many posts matched each gazetteer place (0 when never)."""
    per_place = (
        _geocoded(spark, data_dir)
        .filter(F.col("place_id").isNotNull())
        .groupBy("place_id")
        .agg(F.count(F.lit(1)).alias("n_matched"))
    )
    g = read_gazetteer(spark, data_dir).select("place_id", "street_key")
    return g.join(per_place, "place_id", "left").select(
        "place_id", "street_key", F.coalesce("n_matched", F.lit(0)).cast("long").alias("n_matched")
    )


# ---------------------------------------------------------------- own points


def _own_cells(spark: SparkSession, data_dir: str, extra: list[str]) -> DataFrame:
    s = _one_per_status(spark, data_dir, ["geo", "coordinates"] + extra)
    pts = s.withColumn("_pt", own_point(F.col("geo"), F.col("coordinates"))).filter(F.col("_pt").isNotNull())
    return pts.withColumn("cell_lat", cell(to_e6(F.col("_pt.lat")))).withColumn(
        "cell_lon", cell(to_e6(F.col("_pt.lon")))
    )


def heat_map_own_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geotagged posts per map cell, from the points the posts carry."""
    return _own_cells(spark, data_dir, []).groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("n_posts"))


def nearest_street_by_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gazetteer street nearest to each geotagged post, whatever its text says."""
    s = _one_per_status(spark, data_dir, ["geo", "coordinates"])
    points = s.select("status_id", own_point(F.col("geo"), F.col("coordinates")).alias("p")).filter(F.col("p").isNotNull())
    places = read_gazetteer(spark, data_dir).select("place_id", (F.col("lat_e6") / F.lit(1e6)).alias("lat"), (F.col("lon_e6") / F.lit(1e6)).alias("lon"))
    return nearest_place(points.select("status_id", "p.lat", "p.lon"), places, "status_id")


# HLL sketch precision: 2^14 registers, about 0.8% standard error.
POSTER_SKETCH_LG_K = 14


def approx_distinct_posters_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct posting accounts per map cell (HLL sketches).

    Sketches merge map side, so each task ships one small sketch per cell,
    whatever the number of accounts or posts.
    """
    pts = _own_cells(spark, data_dir, ["user"]).filter(F.col("user.id").isNotNull())
    return pts.groupBy("cell_lat", "cell_lon").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user.id"), POSTER_SKETCH_LG_K)).alias("n_posters_est")
    )


# ---------------------------------------------------------------- delivery lag


def _lags(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _statuses(spark, data_dir, ["captured_via", "received_at", "created_at"])
    created = parse_service_time(F.col("created_at"))
    micros = F.unix_micros(F.col("received_at")) - F.unix_micros(created)
    return s.select("captured_via", created.alias("created_ts"), F.floor(micros / F.lit(1_000_000)).alias("lag_s"))


def delivery_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture path: rows, unparsed times, late (>1h) and negative lags, max lag."""
    lag = F.col("lag_s")
    return _lags(spark, data_dir).groupBy("captured_via").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("created_ts").isNull(), 1)).alias("n_unparsed"),
        F.count(F.when(lag > 3600, 1)).alias("n_late"),
        F.count(F.when(lag < 0, 1)).alias("n_negative"),
        F.max(lag).cast("long").alias("max_lag_s"),
    )


# Rank accuracy of the quantile sketch: rank error at most n / 10,000.
LAG_QUANTILE_ACCURACY = 10_000


def approx_delivery_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of delivery lag per capture path."""
    lags = _lags(spark, data_dir).filter(F.col("created_ts").isNotNull())
    q = F.percentile_approx(F.col("lag_s"), [0.5, 0.9, 0.99], LAG_QUANTILE_ACCURACY)
    per = lags.groupBy("captured_via").agg(q.alias("q"))
    return per.select(
        "captured_via",
        F.col("q")[0].cast("long").alias("p50_lag_s"),
        F.col("q")[1].cast("long").alias("p90_lag_s"),
        F.col("q")[2].cast("long").alias("p99_lag_s"),
    )


def lang_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses per UTC day and language."""
    s = _one_per_status(spark, data_dir, ["created_at", "lang"])
    return s.groupBy(F.to_date(parse_service_time(F.col("created_at"))).alias("day"), "lang").agg(
        F.count(F.lit(1)).alias("n_statuses")
    )


# ---------------------------------------------------------------- scores and terms


def _scored(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    s = _one_per_status(spark, data_dir, ["text"] + (extra or []), text_required=True)
    return score_text(s, "text")


def score_posts_fixed_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and prediction of every status with the fixed incident model."""
    return _scored(spark, data_dir).select("status_id", "z", "p_incident", "prediction")


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses per score decile (p = 1.0 in the top bucket), empty buckets included."""
    bucket = F.least(F.floor(F.col("p_incident") * 10), F.lit(9)).cast("int")
    counts = _scored(spark, data_dir).groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n_statuses"))
    buckets = spark.range(10).select(F.col("id").cast("int").alias("bucket"))
    return buckets.join(counts, "bucket", "left").select(
        "bucket", F.coalesce("n_statuses", F.lit(0)).cast("long").alias("n_statuses")
    )


def hourly_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses and predicted incidents per UTC hour of post time."""
    s = _scored(spark, data_dir, ["created_at"]).withColumn("ts", parse_service_time(F.col("created_at")))
    return (
        s.filter(F.col("ts").isNotNull())
        .groupBy(F.date_trunc("hour", F.col("ts")).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("n_statuses"),
            F.count(F.when(F.col("prediction") == 1.0, 1)).alias("n_incidents"),
        )
    )


TOP_TERMS = 100


def approx_top_terms(spark: SparkSession, data_dir: str, k: int = TOP_TERMS) -> DataFrame:
    """The k most frequent classifier terms across the archive.

    Counts are exact here: the per-term count pre-aggregates map side, so the
    shuffle carries one row per distinct term and task.
    """
    s = _one_per_status(spark, data_dir, ["text"], text_required=True)
    terms = with_terms(s).select(F.explode("terms").alias("term"))
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n_est"))
    return counts.orderBy(F.col("n_est").desc(), F.col("term").asc()).limit(k)


def out_of_vocabulary_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: term occurrences and the share outside the classifier vocabulary."""
    labeled = distinct_posts(read_labeled_posts(spark, data_dir)).filter(F.col("text").isNotNull())
    vocab = fit_vocabulary(with_terms(labeled)).select("term", F.lit(True).alias("known"))
    s = _one_per_status(spark, data_dir, ["text", "created_at"], text_required=True)
    s = s.withColumn("day", F.to_date(parse_service_time(F.col("created_at")))).filter(F.col("day").isNotNull())
    terms = with_terms(s).select("day", F.explode("terms").alias("term"))
    # The vocabulary is capped at its fitted size; the check keeps the broadcast bounded.
    looked = terms.join(small_side(vocab), "term", "left")
    per_day = looked.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_terms"), F.count(F.when(F.col("known").isNull(), 1)).alias("n_oov")
    )
    return per_day.withColumn("oov_rate", F.col("n_oov") / F.col("n_terms"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views; tests compare the
# queries above with them. Copies of a status share their content, so
# DISTINCT on the content columns gives one row per status.

_CLEAN_RE = r"(@[A-Za-z0-9]+)|([^0-9A-Za-z \t])|(\w+://\S+)|(^RT )"

CLEAN_TEXT_SPACED_SQL = f"""
SELECT status_id,
       trim(regexp_replace(regexp_replace(text, '{_CLEAN_RE}', ' ', 'g'), '[ \\t]+', ' ', 'g')) AS clean_text
FROM (SELECT DISTINCT status_id, text FROM statuses)
"""

CLEAN_TEXT_JOINED_SQL = f"""
SELECT status_id,
       trim(regexp_replace(regexp_replace(text, '{_CLEAN_RE}', '', 'g'), '[ \\t]+', ' ', 'g')) AS clean_text
FROM (SELECT DISTINCT status_id, text FROM statuses)
"""

SCORE_POSTS_FIXED_WEIGHTS_SQL = f"""
WITH s AS (SELECT DISTINCT status_id, text FROM statuses WHERE text IS NOT NULL),
t AS (
  SELECT status_id,
         regexp_extract_all(lower(trim(regexp_replace(regexp_replace(text, '{_CLEAN_RE}', ' ', 'g'),
                                                    '[ \\t]+', ' ', 'g'))), '[a-z0-9_]+') AS tok
  FROM s
),
z AS (
  SELECT status_id,
         -1.25 + 1.5 * len(list_filter(tok, lambda x: x = 'accident'))
               + 1.0 * len(list_filter(tok, lambda x: x = 'disabled'))
               + 1.0 * len(list_filter(tok, lambda x: x = 'delays'))
               + 0.5 * len(list_filter(tok, lambda x: x = 'traffic'))
               - 2.0 * len(list_filter(tok, lambda x: x = 'web'))
               - 1.0 * len(list_filter(tok, lambda x: x = 'sunset')) AS z
  FROM t
)
SELECT status_id, z, 1.0 / (1.0 + exp(-z)) AS p_incident,
       CASE WHEN 1.0 / (1.0 + exp(-z)) > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
FROM z
"""

SCORE_HISTOGRAM_SQL = f"""
WITH s AS ({SCORE_POSTS_FIXED_WEIGHTS_SQL}),
b AS (SELECT CAST(least(floor(p_incident * 10), 9) AS INTEGER) AS bucket FROM s)
SELECT r.bucket, CAST(count(b.bucket) AS BIGINT) AS n_statuses
FROM (SELECT CAST(range AS INTEGER) AS bucket FROM range(10)) r LEFT JOIN b ON b.bucket = r.bucket
GROUP BY r.bucket
"""

COLLAPSE_REPOSTS_SQL = """
WITH s AS (SELECT DISTINCT status_id, repost_of_id, "user".id AS user_id FROM statuses)
SELECT repost_of_id AS original_id,
       count(DISTINCT status_id) AS n_reposts,
       count(DISTINCT user_id) AS n_reposters,
       bool_or(repost_of_id IN (SELECT status_id FROM statuses)) AS original_in_archive
FROM s WHERE repost_of_id IS NOT NULL
GROUP BY repost_of_id
"""

KEYWORD_SEARCH_POSTS_SQL = """
WITH s AS (SELECT DISTINCT status_id, created_at, text, lang FROM statuses WHERE text IS NOT NULL),
t AS (SELECT *, list_transform(regexp_extract_all(text, '#?[A-Za-z0-9_]+'), lambda x: lower(x)) AS tok FROM s)
SELECT status_id, created_at, text FROM t
WHERE lang = 'en'
  AND (list_contains(tok, 'traffic') OR list_contains(tok, '#traffic'))
  AND (list_contains(tok, 'nyc') OR list_contains(tok, '#nyc'))
"""

HEAT_MAP_OWN_COORDINATES_SQL = """
WITH s AS (SELECT DISTINCT status_id, geo.coordinates AS g, coordinates.coordinates AS c FROM statuses),
p AS (
  SELECT CASE WHEN len(c) = 2 AND c[1] IS NOT NULL AND c[2] IS NOT NULL THEN c[2]
              WHEN len(g) = 2 AND g[1] IS NOT NULL AND g[2] IS NOT NULL THEN g[1] END AS lat,
         CASE WHEN len(c) = 2 AND c[1] IS NOT NULL AND c[2] IS NOT NULL THEN c[1]
              WHEN len(g) = 2 AND g[1] IS NOT NULL AND g[2] IS NOT NULL THEN g[2] END AS lon
  FROM s
)
SELECT CAST(floor(round(lat * 1000000) / 10000) AS BIGINT) AS cell_lat,
       CAST(floor(round(lon * 1000000) / 10000) AS BIGINT) AS cell_lon,
       count(*) AS n_posts
FROM p WHERE lat IS NOT NULL AND lon IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
GROUP BY 1, 2
"""

DELIVERY_LAG_PROFILE_SQL = """
WITH p AS (
  SELECT captured_via, received_at,
         CASE WHEN regexp_matches(created_at, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$')
              THEN try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') END AS created_ts
  FROM statuses
),
l AS (SELECT captured_via, created_ts,
             CAST(floor((epoch_us(received_at) - epoch_us(created_ts)) / 1000000.0) AS BIGINT) AS lag_s FROM p)
SELECT captured_via, count(*) AS n_rows, count(*) FILTER (WHERE created_ts IS NULL) AS n_unparsed,
       count(*) FILTER (WHERE lag_s > 3600) AS n_late, count(*) FILTER (WHERE lag_s < 0) AS n_negative,
       max(lag_s) AS max_lag_s
FROM l GROUP BY captured_via
"""
