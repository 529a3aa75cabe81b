"""Find and mask personal data.

Four kinds have a fixed format and a check: e-mail and IP addresses, card
numbers (Luhn) and phone numbers. For the rest, generous patterns propose spans:
long runs of letters and digits, and runs of grouped digits. Boosted trees weigh
their format and the words before them, and a limit set on held-out spans
decides. The trees become one column expression, so a single pass over the
texts finds everything.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.tables import free_name, read_documents, stage_table

# In the order in which spans that start together are listed.
KINDS = ["email", "ip", "card", "phone", "secret", "number"]

# The possessive forms match the same spans as the plain ones, in time linear in the text.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# What may be a secret (a key or token) or an unchecked number of a person or account.
SECRET = r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{16,}+"
NUMBER = r"(?<![A-Za-z0-9.+])[0-9](?:[ .()-]{0,2}[0-9]){6,}+(?![A-Za-z0-9])"

# Words that announce something private.
NAMED = r"(?i)(?:token|secret|passw|key|auth|card|account|konto|compte|cuenta|phone|tel|ssn|iban)[^\p{L}\p{N}]*$"
CONTEXT_CHARS = 24

SPANS = "array<struct<start:int,end:int,kind:string,value:string>>"
# The trees are fitted on at most this many proposed spans.
TRAINING_SPANS = 20_000
PRECISION = 0.95


# --- spans by pattern --------------------------------------------------------------------


def find_spans(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost matches as ``start, end, kind, value`` in code points, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))

    def place(so_far: Column, pair: Column) -> Column:
        start = so_far["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).cast(SPANS).alias("spans"))

    pairs = F.arrays_zip(gaps.alias("gap"), found.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    placed = F.aggregate(pairs, start, place, lambda x: x["spans"])
    return F.when(text.rlike(pattern), placed).otherwise(F.array().cast(SPANS))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def checked_spans(text: Column) -> Column:
    """E-mail and IP addresses, card and phone numbers that pass their checks, by start and kind."""
    emails = find_spans(text, EMAIL, "email")
    ips = F.filter(find_spans(text, IP, "ip"), lambda s: s["value"].rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"))
    cards = F.filter(
        find_spans(text, CARD, "card"),
        lambda s: F.length(_digits(s["value"])).between(12, 19) & F.call_function("luhn_check", _digits(s["value"])),
    )
    phones = F.filter(find_spans(text, PHONE, "phone"), lambda s: F.length(_digits(s["value"])).between(9, 15))
    return in_order(F.concat(emails, ips, cards, phones))


def in_order(spans: Column) -> Column:
    rank = F.create_map(*[x for i, k in enumerate(KINDS) for x in (F.lit(k), F.lit(i))])
    keyed = F.transform(spans, lambda s: F.struct(s["start"], rank[s["kind"]].alias("rank"), s["end"], s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


# --- proposed spans and boosted trees ---------------------------------------------------------

FEATURES = {
    "n_chars": lambda s: F.length(s["value"]),
    "n_digits": lambda s: F.length(_digits(s["value"])),
    "n_upper": lambda s: F.length(F.regexp_replace(s["value"], "[^A-Z]", "")),
    "n_hex": lambda s: F.length(F.regexp_replace(s["value"], "[^0-9a-fA-F]", "")),
    "n_breaks": lambda s: F.length(F.regexp_replace(s["value"], "[0-9A-Za-z]", "")),
    "changes": lambda s: F.size(F.regexp_extract_all(s["value"], F.lit("[0-9][A-Za-z]|[A-Za-z][0-9]"), F.lit(0))),
    "named": lambda s: s["before"].rlike(NAMED).cast("int"),
    "quoted": lambda s: s["before"].rlike("[\"'=:]$").cast("int"),
}


def proposed_spans(text: Column, checked: Column) -> Column:
    """Spans that may be private and touch no checked span, with the text before them."""
    spans = F.concat(find_spans(text, SECRET, "secret"), find_spans(text, NUMBER, "number"))
    spans = F.filter(spans, lambda s: s["value"].rlike("[0-9]"))
    free = F.filter(spans, lambda s: ~F.exists(checked, lambda c: (c["start"] < s["end"]) & (s["start"] < c["end"])))

    def before(s: Column) -> Column:
        start = F.greatest(F.lit(0), s["start"] - CONTEXT_CHARS)
        return F.substring(text, start + 1, s["start"] - start)

    return F.transform(free, lambda s: F.struct(s["start"], s["end"], s["kind"], s["value"], before(s).alias("before")))


@dataclass
class SpanModel:
    """Boosted trees as nested tuples and, for each kind, the score from which a span counts."""

    trees: list[tuple] = field(default_factory=list)
    limits: dict[str, float] = field(default_factory=dict)

    def score(self, span: Column) -> Column:
        values = [make(span).cast("double") for make in FEATURES.values()]

        def walk(node: tuple) -> Column:
            if len(node) == 1:
                return F.lit(node[0])
            feature, limit, left, right = node
            return F.when(values[feature] <= limit, walk(left)).otherwise(walk(right))

        total = F.lit(0.0)
        for weight, root in self.trees:
            total = total + F.lit(weight) * walk(root)
        return total

    def accepts(self, span: Column) -> Column:
        if not self.trees or not self.limits:
            return F.lit(False)
        limit = F.create_map(*[x for k, v in self.limits.items() for x in (F.lit(k), F.lit(v))])
        return F.coalesce(self.score(span) >= limit[span["kind"]], F.lit(False))


def _tree(node) -> tuple:
    if node.subtreeDepth() == 0:
        return (float(node.prediction()),)
    split = node.split()
    return (split.featureIndex(), float(split.threshold()), _tree(node.leftChild()), _tree(node.rightChild()))


def train_span_model(documents: DataFrame, training_spans: int = TRAINING_SPANS) -> SpanModel:
    """Fit the trees on spans that the corpus itself labels.

    A span counts as private where a word such as "token" or "account" announces
    it. The trees see format only, so they find such values without the word. A
    kind of span that is never announced gets no limit and adds nothing. At most
    ``training_spans`` spans are used, drawn by a hash. With too few examples of
    either sort nothing is proposed beyond the checked spans.
    """
    text = F.coalesce(documents["text"].cast("string"), F.lit(""))
    rows = documents.select(text.alias("text")).where(F.col("text").rlike("[0-9]"))
    rows = rows.withColumn("checked", checked_spans(F.col("text")))
    spans = rows.select(F.explode(proposed_spans(F.col("text"), F.col("checked"))).alias("s"))
    spans = spans.select(
        F.col("s.kind").alias("kind"),
        F.col("s.value").alias("value"),
        F.col("s.before").rlike(NAMED).cast("double").alias("label"),
        *[make(F.col("s")).cast("double").alias(name) for name, make in FEATURES.items()],
    ).distinct()
    drawn = F.xxhash64("value", "label")
    sample = stage_table(spans.withColumn("draw", drawn).orderBy("draw").limit(training_spans), "span-sample")
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if min(counts.get(0.0, 0), counts.get(1.0, 0)) < 10:
        return SpanModel()
    # The announcing word is the label, so the trees learn from everything but it.
    names = [n for n in FEATURES if n != "named"]
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(sample).coalesce(2)
    held = F.pmod("draw", F.lit(5)) == 0
    fitted = GBTClassifier(maxIter=10, maxDepth=3, seed=1).fit(vectors.where(~held))
    return _calibrated(fitted, names, vectors.where(held))


def _calibrated(fitted: GBTClassificationModel, names: list[str], held: DataFrame) -> SpanModel:
    """For each kind the lowest score from which at least ``PRECISION`` of held-out spans are private."""
    places = [list(FEATURES).index(n) for n in names]

    def renamed(node: tuple) -> tuple:
        return node if len(node) == 1 else (places[node[0]], node[1], renamed(node[2]), renamed(node[3]))

    trees = [
        (float(weight), renamed(_tree(tree._call_java("rootNode"))))
        for weight, tree in zip(fitted.treeWeights, fitted.trees)
    ]
    scored = fitted.transform(held).select("kind", "label", "rawPrediction").collect()  # part of the bounded sample
    limits = {}
    for kind in {r["kind"] for r in scored}:
        # The classifier reports twice the sum of the trees, as a pair of opposite values.
        rows = [(r["rawPrediction"][1], r["label"]) for r in scored if r["kind"] == kind]
        scores, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
        for limit in np.unique(scores):
            if labels[scores >= limit].mean() >= PRECISION:
                limits[kind] = float(limit) - 1e-9
                break
    return SpanModel(trees, limits)


# --- documents -------------------------------------------------------------------------------------


def with_spans(documents: DataFrame, model: SpanModel, checked: str, spans: str) -> DataFrame:
    """Add the checked spans and all spans of ``text`` under the given names."""
    text = F.coalesce(documents["text"].cast("string"), F.lit(""))
    # Nearly all private values hold a digit or an @; other texts skip the patterns.
    marked = documents.withColumn(checked, F.when(text.rlike("[0-9@]"), checked_spans(text)).otherwise(F.array().cast(SPANS)))
    added = F.filter(proposed_spans(text, F.col(checked)), model.accepts)
    plain = F.transform(added, lambda s: F.struct(s["start"], s["end"], s["kind"], s["value"])).cast(SPANS)
    alone = F.filter(
        plain,
        lambda s: ~F.exists(
            plain,
            lambda o: (o["start"] < s["end"])
            & (s["start"] < o["end"])
            & ((o["end"] - o["start"] > s["end"] - s["start"]) | ((o["kind"] > s["kind"]) & (o["end"] - o["start"] == s["end"] - s["start"]))),
        ),
    )
    found = F.when(text.rlike("[0-9]"), in_order(F.concat(F.col(checked), alone))).otherwise(F.col(checked))
    return marked.withColumn(spans, found)


def mask_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """``documents`` with every found span replaced by its kind, such as ``<email>``.

    Of spans that overlap, the first is replaced and the others end with it. Null
    texts stay null; all other columns stay as they are.
    """
    checked = free_name(documents, "checked_spans")
    spans = free_name(documents, "all_spans")
    text = F.col("text")

    def step(so_far: Column, s: Column) -> Column:
        gap = F.substring(text, so_far["at"] + 1, s["start"] - so_far["at"])
        mask = F.concat(F.lit("<"), s["kind"], F.lit(">"))
        new = F.struct(s["end"].alias("at"), F.concat(so_far["text"], gap, mask).alias("text"))
        return F.when(s["start"] >= so_far["at"], new).otherwise(
            F.struct(F.greatest(so_far["at"], s["end"]).alias("at"), so_far["text"].alias("text"))
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    end = F.aggregate(F.col(spans), start, step, lambda x: F.concat(x["text"], F.substring(text, x["at"] + 1, F.length(text))))
    masked = F.when(F.size(spans) > 0, end).otherwise(text)
    return with_spans(documents, model, checked, spans).withColumn("text", masked).select(*documents.columns)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document of the corpus holds personal data."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    found = with_spans(documents, train_span_model(documents), "checked", "found")

    def count(kind: str) -> Column:
        return F.size(F.filter("checked", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in ("email", "ip", "card", "phone")],
        F.sha2(span_list(F.col("checked")), 256).alias("base_sha256"),
        span_list(F.col("found")).alias("spans"),
    )
