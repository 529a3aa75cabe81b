"""Locate posts by joining their street phrases to a gazetteer.

Each post yields candidate keys; the best key found in the gazetteer wins:

1. first priority: the last 1..5 words of the post's standardised street
   phrase (the address parser's ``street_full``);
2. second priority: every run of 1..5 consecutive words of the cleaned text,
   with long street types shortened, which finds names such as 'Broadway'.

Ties go to the longer key, then the earlier start word. Where one key names
several places, the lower ``place_rank`` (null last) and then the lower
``place_id`` win; that choice does not depend on the post, so it is made once
on the gazetteer.

Plan: candidates are listed on Arrow batches, best first. While the gazetteer is
small, those that name no place are dropped there, so about one row per post
reaches the join. The winning place is picked with ``min_by`` over the
candidate's position; grouping by the post key reuses the input's partitioning
on that key, so no extra shuffle happens when the input is already clustered by
it. Misses keep their row with nulls.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.address import STREET_TYPES, parse_address, with_standardized, words_of
from trafficlens.session import BROADCAST_MAX_ROWS, small_side

MAX_KEY_WORDS = 5


def normalize_key(c: Column) -> Column:
    """Gazetteer keys are compared trimmed and lower-cased."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def best_place_per_key(gazetteer: DataFrame) -> DataFrame:
    """One place per normalised key: lowest place_rank (null last), then place_id.

    The gazetteer is a small reference table; this window runs once on it.
    """
    g = gazetteer.withColumn("key_norm", normalize_key(F.col("street_key")))
    w = Window.partitionBy("key_norm").orderBy(F.col("place_rank").asc_nulls_last(), F.col("place_id").asc())
    return g.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select("key_norm", "place_id")


def candidate_keys(text: str, phrase: str | None, first_words: frozenset[str] | None = None) -> list[str]:
    """Every key that a cleaned text may name, best first.

    ``phrase`` is its standardised street phrase, null if it has none. Runs of the
    text's words are left out if ``first_words``, those of all keys, lacks their first.
    """
    tail = words_of(phrase.lower())[-MAX_KEY_WORDS:] if phrase else []
    keys = [" ".join(tail[i:]) for i in range(len(tail))]
    words = [STREET_TYPES.get(w, w) for w in words_of(text.lower())]
    starts = [i for i, w in enumerate(words) if first_words is None or w in first_words]
    for n in range(min(MAX_KEY_WORDS, len(words)), 0, -1):
        keys += [" ".join(words[i : i + n]) for i in starts if i + n <= len(words)]
    return keys


def _candidate_keys(text: Column, phrase: Column, known: frozenset[str] | None) -> Column:
    first_words = None if known is None else frozenset(k.split(" ", 1)[0] for k in known)

    @F.arrow_udf("array<string>")
    def listed(texts: pa.Array, phrases: pa.Array) -> pa.Array:
        found = [candidate_keys(t or "", p, first_words) for t, p in zip(texts.to_pylist(), phrases.to_pylist())]
        if known is not None:
            found = [[k for k in keys if k in known] for keys in found]
        return pa.array(found, pa.list_(pa.string()))

    return listed(text, phrase)


def look_up_keys(df: DataFrame, text_col: str, carry: list[str], keys: DataFrame, key: str) -> DataFrame:
    """Join each row's candidate keys with column ``key`` of ``keys``.

    Returns ``carry``, the columns of ``keys`` and ``_rank``, which is lowest for the
    best candidate and null where nothing was found. Every row stays. If ``keys`` is
    small, only candidates that it holds leave the Arrow batches; a larger table is
    joined with all of them.
    """
    listed = keys.select(key).limit(BROADCAST_MAX_ROWS + 1).toArrow()[key].to_pylist()
    known = frozenset(listed) if len(listed) <= BROADCAST_MAX_ROWS else None
    step = df.withColumn("_street_full", parse_address(F.col(text_col))["street_full"])
    step = with_standardized(step, "_street_full", prefix="_")
    candidates = _candidate_keys(F.col(text_col), F.col("_standardized"), known)
    exploded = step.select(*carry, F.posexplode_outer(candidates).alias("_at", "_key"))
    looked_up = exploded.join(F.broadcast(keys) if known is not None else keys, F.col("_key") == keys[key], "left")
    found = keys[key].isNotNull()
    return looked_up.filter(found | (F.coalesce("_at", F.lit(0)) == 0)).select(*carry, *keys.columns, F.when(found, F.col("_at")).alias("_rank"))


def geocode(
    df: DataFrame,
    text_col: str,
    gazetteer: DataFrame,
    carry: list[str] | None = None,
    place_columns: list[str] | None = None,
) -> DataFrame:
    """Add the gazetteer match of ``text_col`` (a cleaned text) to each row.

    ``carry`` lists the input columns kept in the output (default: all);
    its first column should be the row key. Output adds ``matched_key``,
    ``place_id`` and ``place_columns`` of the gazetteer (default ``lat_e6``,
    ``lon_e6``), all null on a miss. One output row per input row.
    """
    carry = carry or df.columns
    place_columns = place_columns if place_columns is not None else ["lat_e6", "lon_e6"]
    keys = best_place_per_key(gazetteer)

    posts = df.select(*carry, *([text_col] if text_col not in carry else []))
    ranked = look_up_keys(posts, text_col, carry, keys.withColumnRenamed("place_id", "_place"), "key_norm")
    best = ranked.groupBy(*carry).agg(F.min_by("_place", "_rank").alias("place_id"))

    places = gazetteer.select(
        "place_id", normalize_key(F.col("street_key")).alias("matched_key"), *place_columns
    )
    places = small_side(places)
    return best.join(places, "place_id", "left").select(*carry, "matched_key", "place_id", *place_columns)


# A word of a street key can be misspelt if it is at least this long and has letters only.
MISSPELT_WORD = "^[a-z]{5,}$"
# The characters that cleaned, lower-cased text can hold in a word.
WORD_CHARACTERS = "abcdefghijklmnopqrstuvwxyz0123456789"
# A street key has a few hundred misspellings, of some 20 bytes each.
MISSPELLINGS_MAX_ROWS = 2_000_000


def slips(word: Column) -> Column:
    """Every word that one slip makes of a word: a character left out, swapped with the next, replaced or added."""
    letters = F.array(*[F.lit(c) for c in WORD_CHARACTERS])
    spots = F.sequence(F.lit(1), F.length(word))

    def head(i: Column) -> Column:
        return F.substring(word, F.lit(1), i - 1)

    def tail(i: Column) -> Column:
        return F.substring(word, i, F.length(word))

    left_out = F.transform(spots, lambda i: F.concat(head(i), tail(i + 1)))
    swapped = F.transform(spots, lambda i: F.concat(head(i), F.substring(word, i + 1, F.lit(1)), F.substring(word, i, F.lit(1)), tail(i + 2)))
    replaced = F.flatten(F.transform(spots, lambda i: F.transform(letters, lambda c: F.concat(head(i), c, tail(i + 1)))))
    gaps = F.sequence(F.lit(1), F.length(word) + 1)
    added = F.flatten(F.transform(gaps, lambda i: F.transform(letters, lambda c: F.concat(head(i), c, tail(i)))))
    return F.array_remove(F.array_distinct(F.concat(left_out, swapped, replaced, added)), word)


def misspelt_keys(gazetteer: DataFrame) -> DataFrame:
    """Every street key with one slip in one word, and the place that it then means.

    Where several street keys can be misspelt alike, the lower ``place_rank`` and
    ``place_id`` win, as for places that share a key.
    """
    keys = gazetteer.select(normalize_key(F.col("street_key")).alias("matched_key"), "place_id", "place_rank")
    words = keys.withColumn("words", F.split("matched_key", " ")).select("*", F.posexplode("words").alias("at", "word"))
    words = words.filter(F.col("word").rlike(MISSPELT_WORD)).withColumn("slip", F.explode(slips(F.col("word"))))
    rest = F.slice("words", F.col("at") + 2, F.size("words"))
    written = F.array_join(F.concat(F.slice("words", F.lit(1), F.col("at")), F.array("slip"), rest), " ")
    order = F.struct(F.coalesce("place_rank", F.lit(2**31 - 1)).alias("rank"), "place_id")
    best = words.groupBy(written.alias("written")).agg(F.min_by(F.struct("matched_key", "place_id"), order).alias("meant"))
    return best.select("written", "meant.*")


def geocode_misspelt(df: DataFrame, text_col: str, gazetteer: DataFrame, key: str) -> DataFrame:
    """The place of each cleaned text by a street key with one slip in it.

    Candidates and preferences are those of ``geocode``. Returns ``key``,
    ``written`` (the candidate), ``matched_key`` and ``place_id``, all but the key
    null on a miss. All misspellings of the gazetteer are listed first, so a text
    is looked up as it stands.
    """
    known = small_side(misspelt_keys(gazetteer), MISSPELLINGS_MAX_ROWS)
    found = look_up_keys(df.select(key, text_col), text_col, [key], known, "written")
    best = found.groupBy(key).agg(F.min_by(F.struct("written", "matched_key", "place_id"), "_rank").alias("best"))
    return best.select(key, "best.*")
