"""Document fingerprints from spot signatures.

A spot is a common word (an anchor such as "the" or "der") with the content
words that follow it. Boilerplate holds few anchors, running text many, so the
set of a text's spots stands for its content. Where many words follow each other
without an anchor, as in tables, code and other languages, some groups of three
words are spots too. Texts are compared by the share of spots they have in common.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.tables import read_documents

# Common words of English, German, French and Spanish.
ANCHORS = (
    "the a an and of to in is it for on with that this was are be as at by or not from have "
    "der die das und ist in den von zu mit dem des ein eine nicht auf für "
    "le la les de du des et un une est que qui en dans pour par sur "
    "el los las y que es un una del se con por para"
).split()

# So many words in a row without an anchor are a stretch; one in three of its groups of three words is a spot.
STRETCH_WORDS = 12
STRETCH_SHARE = 3
# Letters of scripts that write words without blanks: each counts as a word.
UNSPACED = r"[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff]"

THRESHOLD = 0.8


def spots(text: Column) -> Column:
    """The distinct hashed spots of a whole text: each anchor with the next two content words.

    The start of the text counts as an anchor. A text with no content word has
    one spot, made of all its words; so has a text without words. In stretches
    without anchors, groups of three words are chosen by their hash. What is
    chosen depends on the stretch alone, so an edit leaves the spots elsewhere.
    """
    anchor = "(?:" + "|".join(sorted({*ANCHORS, r"\^"})) + ") "
    chain = f"(?<= )(?=({anchor}(?:{anchor})*+[^ ]++ (?:(?:{anchor})*+[^ ]++ )?)){anchor}"
    other = f"[^ ]{{{max(map(len, ANCHORS)) + 1},}}+ |(?!{anchor})[^ ]++ "
    stretch = f"(?<= )(?:{other}){{{STRETCH_WORDS},}}+"
    group = "(?=([^ ]++ [^ ]++ [^ ]++ ))[^ ]++ "
    words = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")
    words = F.regexp_replace(words, UNSPACED + "(?=[^ ])", "$0 ")
    plain = F.concat(F.lit(" ^ "), F.ltrim(words), F.lit(" "))

    def found(words: Column) -> Column:
        both = F.array(F.regexp_extract_all(words, F.lit(chain), F.lit(1)), F.array(words))
        stretches = F.regexp_extract_all(words, F.lit(stretch), F.lit(0))
        groups = F.flatten(F.transform(stretches, lambda s: F.regexp_extract_all(s, F.lit(group), F.lit(1))))
        chosen = F.filter(groups, lambda g: F.pmod(F.xxhash64(g), F.lit(STRETCH_SHARE)) == 0)
        return F.concat(F.filter(both, lambda a: F.size(a) > 0)[0], chosen)

    # The one-element array makes Spark prepare and search each text once only.
    strings = F.transform(F.array(plain), found)[0]
    return F.array_sort(F.array_distinct(F.transform(strings, lambda s: F.xxhash64(s))))


def fingerprint(spot_set: Column) -> Column:
    """Sixteen hexadecimal digits that stand for the set."""
    return F.lpad(F.lower(F.hex(F.xxhash64(spot_set))), 16, "0")


def likeness(a: Column, b: Column) -> Column:
    """Spots in common as a share of all spots of both sets (Jaccard)."""
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def find_similar(queries: DataFrame, corpus: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """All pairs ``(query_id, doc_id, likeness)`` of a query and a document at least this alike.

    Both frames hold ``doc_id`` and ``spots``. Sets as alike as that differ
    little in size, so documents are partitioned by the logarithm of their
    set's length and a query meets its own and the two neighbouring partitions.
    There only sets that share one of their first spots can reach the threshold;
    those are compared in full.
    """
    step = math.log(1 / threshold)
    length = F.floor(F.log(F.size("spots").cast("double")) / F.lit(step)).cast("int")
    first = F.slice("spots", 1, (F.size("spots") - F.ceil(threshold * F.size("spots") - 1e-9) + 1).cast("int"))
    near = F.explode(F.array(length - 1, length, length + 1)).alias("length")
    asked = queries.select(F.col("doc_id").alias("query_id"), F.col("spots").alias("query_spots"), near, first.alias("f"))
    asked = asked.withColumn("spot", F.explode("f")).drop("f")
    held = corpus.select("doc_id", "spots", length.alias("length"), F.explode(first).alias("spot"))
    smaller, larger = F.least(F.size("query_spots"), F.size("spots")), F.greatest(F.size("query_spots"), F.size("spots"))
    met = asked.join(held, ["length", "spot"]).where(smaller >= threshold * larger)
    # A pair meets at each shared first spot; only the first of them counts.
    both = F.array_min(F.array_intersect("query_spots", "spots"))
    alike = met.where(F.col("spot") == both).withColumn("likeness", likeness(F.col("query_spots"), F.col("spots")))
    return alike.where(F.col("likeness") >= threshold).select("query_id", "doc_id", "likeness")


def with_next_text(documents: DataFrame) -> DataFrame:
    """The documents with ``next_text``, the text of the next one by id; the last one's is the first text.

    ``spots`` and ``next_spots`` hold the spots of both texts, each found once.
    Ids are cut into ranges of about equal size. Each range gets the first
    document of the following range as an extra row, so a window within the
    range finds every successor. Null ids come first; rows with the same id
    follow each other in the order of their texts' hashes.
    """
    spark = documents.sparkSession
    plain = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted({int(c) for c in plain.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts)})
    if cuts:
        limits = F.array(*[F.lit(c).cast("long") for c in cuts])
        below = F.size(F.filter(limits, lambda c: c <= F.col("doc_id")))
        ranged = plain.withColumn("range", F.coalesce(F.when(F.col("doc_id").isNotNull(), below), F.lit(0)))
    else:
        ranged = plain.withColumn("range", F.lit(0))

    known = F.coalesce("doc_id", F.lit(-(2**63)).cast("long"))
    ranged = ranged.withColumn("place", known)
    firsts = ranged.groupBy("range").agg(F.min("place").alias("place"))  # one row for each range
    order = Window.orderBy("range")
    last = F.max("range").over(Window.partitionBy())
    firsts = firsts.select("place", F.coalesce(F.lag("range").over(order), last).alias("before"))
    extra = ranged.join(F.broadcast(firsts), "place").withColumn("hash", F.xxhash64("text"))
    extra = extra.groupBy("before").agg(F.min_by("text", "hash").alias("text"))
    extra = extra.select(
        F.lit(None).cast("long").alias("doc_id"), "text", F.col("before").alias("range"), F.lit(0).cast("long").alias("place"),
        F.lit(True).alias("extra"),
    )
    rows = ranged.withColumn("extra", F.lit(False)).unionByName(extra).withColumn("hash", F.xxhash64("text"))
    following = Window.partitionBy("range").orderBy("extra", "place", "hash")
    # Spots are found after the shuffle that the window needs, so only texts are sent.
    rows = rows.repartition("range").withColumn("spots", spots(F.col("text")))
    both = rows.select("*", *[F.lead(c).over(following).alias(f"next_{c}") for c in ("text", "spots")])
    return both.where("not extra").select("doc_id", "text", "spots", "next_text", "next_spots")


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """How alike each document is to an edited copy and to the next document.

    The edited copy has its last quarter replaced by the start of the next
    document. Null texts count as empty.
    """
    n = F.length("text")
    quarter = F.expr("length(text) div 4").cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next_text", F.lit(1), quarter))
    rows = with_next_text(documents).select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        F.sha2(edited, 256).alias("edited_sha256"),
        F.col("spots").alias("own"),
        spots(edited).alias("edited"),
        F.col("next_spots").alias("next"),
    )
    return rows.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
        F.size("own").alias("n_spots"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how it holds up against an edit."""
    return compare_with_edits(read_documents(spark, data_dir))
