"""Shards, fingerprints, quality, personal data and toxicity on small made-up rows."""

import collections
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from trafficlens.llm import perplexity, personal, sharding, spots, toxicity


@pytest.mark.parametrize("limit", [10**9, 2000, 100])
def test_shards_stay_below_the_limit(on_disk, odd_rows, tmp_path, limit):
    rows = odd_rows + [(100, "same")] * 90 + [(1000 + i, "abcde" * (i % 7)) for i in range(300)]
    docs = on_disk(rows)
    table = sharding.write_shards(docs, docs["doc_id"], F.octet_length("text"), str(tmp_path / "shards"), limit)
    got = table.collect()
    assert collections.Counter((r.doc_id, r.text) for r in got) == collections.Counter(rows)
    sums, most = collections.Counter(), collections.defaultdict(int)
    for r in got:
        size = len((r.text or "").encode())
        assert r.shard.n_bytes == size and r.shard.id == r.shard_id
        sums[r.shard_id] += size
        most[r.shard_id] = max(most[r.shard_id], size)
    assert all(total <= max(limit, most[s]) for s, total in sums.items())
    some = got[-1].shard_id
    assert table.where(F.col("shard_id") == some).count() == sum(r.shard_id == some for r in got)
    assert sharding.assign_shards(docs.limit(0), docs["doc_id"], F.octet_length("text"), limit).count() == 0


def test_a_large_key_fills_few_shards(spark):
    rows = spark.range(1000).select(F.lit("hot").alias("source"), F.repeat(F.lit("x"), 1500).alias("text"), F.col("id").alias("shard"))
    got = sharding.assign_shards(rows, rows["source"], F.octet_length("text"), 200_000).groupBy("shard_.id").agg(F.sum("shard_.n_bytes").alias("n")).collect()
    assert len(got) == 8 and sum(r["n"] for r in got) == 1_500_000
    large = sharding.assign_shards(rows, rows["source"], F.octet_length("text"), 10_000).groupBy("shard_.id").agg(F.sum("shard_.n_bytes").alias("n")).collect()
    assert len(large) < 190 and max(r["n"] for r in large) <= 10_000


def test_fingerprints_tell_edits_from_other_texts(on_disk, odd_rows):
    got = {r.doc_id: r for r in spots.compare_with_edits(on_disk(odd_rows)).collect()}
    assert len(got) == len({i for i, _ in odd_rows})
    assert got[1].fingerprint == got[2].fingerprint and got[2].near_next == 1.0
    assert got[4].near_next > 0.5 and got[6].near_next == 0.0
    ids = sorted((i for i, _ in odd_rows if i is not None))
    assert spots.with_next_text(on_disk(odd_rows)).where("doc_id = 7").first().next_text == odd_rows[6][1] and ids[-1] == 7


def test_texts_without_common_words_are_told_apart(on_disk):
    random.seed(7)
    # Made-up words and made-up Chinese letters: no text holds a common word, and the first words are the same.
    rows = [(i, "item price " + " ".join(f"k{random.randrange(10**6)}" for _ in range(300))) for i in range(3)]
    rows += [(i, "\u4e00\u4e8c" + "".join(chr(random.randrange(0x4E10, 0x9000)) for _ in range(300))) for i in range(3, 6)]
    got = spots.compare_with_edits(on_disk(rows)).collect()
    assert len({r.fingerprint for r in got}) == len(rows)
    assert all(r.near_next < 0.1 and 0.3 < r.near_edited < 0.8 and r.n_spots > 50 for r in got)


def test_similar_documents_equal_brute_force(on_disk):
    random.seed(5)
    words = "the of and in river stone cloud green quiet market lamp winter".split()
    base = [random.choice(words) for _ in range(200)]
    rows = [(i, " ".join(base[: 200 - i] + [f"n{i}x{k}" for k in range(i)])) for i in range(0, 60, 4)]
    docs = on_disk(rows).select("doc_id", spots.spots(F.col("text")).alias("spots"))
    sets = {r.doc_id: set(r.spots) for r in docs.collect()}
    want = {(a, b) for a in sets for b in sets if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert {(r.query_id, r.doc_id) for r in spots.find_similar(docs, docs).collect()} == want


def test_quality_measures(on_disk, odd_rows):
    line = "one two three four five six seven eight nine ten"
    rows = odd_rows + [(30, f"{line}\n{line}\n#a $b"), (31, " ".join(f"u{i}" for i in range(40)))]
    got = {r.doc_id: r for r in perplexity.judge_documents(on_disk(rows)).collect()}
    assert (got[30].n_words, got[30].n_symbols, got[30].n_dup_lines, got[30].n_repeat_words) == (22, 2, 1, 20)
    assert got[30].base_failed and got[1].base_failed and not got[1].kept and not got[31].base_failed


def test_language_model_sums_to_one(spark):
    random.seed(3)
    every = ["".join(x) for x in itertools.product("ab\u03b1\U0001f600\n", repeat=4)]
    # Most n-grams are unseen, and some contexts are too.
    counts = spark.createDataFrame([("en", x, random.choice((0, 0, 0, 0, 0, 0, 1, 1, 2, 3, 4, 9))) for x in every], "lang string, ngram string, n long")
    chances = {r.ngram: r.chance for r in perplexity.fit_kneser_ney(counts).collect()}
    assert chances.keys() == set(every) and min(chances.values()) > 0
    for context in {x[:3] for x in every}:
        assert abs(sum(c for x, c in chances.items() if x[:3] == context) - 1) < 1e-6


def test_random_letters_are_rejected_in_any_alphabet(on_disk):
    random.seed(9)
    # Made-up Greek words; the last texts have the same letters in random order.
    letters = "αβγδεζηθικλμνξοπρστυφχψω"
    words = ["".join(random.choices(letters, k=random.randint(3, 8))) for _ in range(60)]
    rows = [(i, " ".join(random.choices(words, k=150))) for i in range(300)]
    noise = [(i, " ".join("".join(random.choices(letters, k=random.randint(3, 8))) for _ in range(150))) for i in range(300, 306)]
    got = {r.doc_id: r for r in perplexity.judge_documents(on_disk(rows + noise)).collect()}
    assert not any(r.base_failed for r in got.values())
    assert {i for i, r in got.items() if not r.kept} == {i for i, _ in noise}


# Made up: no real person's data.
PRIVATE = "a@b.c_d@e.org x 1.2.3.4.5 999.1.1.1, 4111 1111 1111 1111, 4111111111111112 +1 (017) 555-7713. é 010.0.0.255 +12 345"


def _checked(text):
    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    tests = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: max(map(int, v.split("."))) <= 255),
        (r"[0-9]([\x20-]?[0-9])+", lambda v, d: 12 <= len(d) <= 19 and luhn(d)),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 9 <= len(d) <= 15),
    ]
    found = [
        (m.start(), k, m.end())
        for k, (pattern, good) in enumerate(tests)
        for m in re.finditer(pattern, text)
        if good(m.group(), re.sub("[^0-9]", "", m.group()))
    ]
    return ",".join(f"{personal.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_personal_data_equals_plain_patterns(on_disk, odd_rows):
    rows = odd_rows + [(40, PRIVATE), (41, "1 2 " * 20_000), (42, "7" * 50_000), (43, "a." * 9000 + "b@c" + ".d" * 9000)]
    docs = personal.with_spans(on_disk(rows), personal.SpanModel(), "checked", "found")
    got = docs.select("doc_id", personal.span_list(F.col("checked")).alias("s")).collect()
    assert {(r.doc_id, r.s) for r in got} == {(i, _checked(t or "")) for i, t in rows}
    masked = personal.mask_personal_data(on_disk(rows), personal.SpanModel()).where("doc_id = 40").first().text
    assert "<card>, 4111111111111112 <phone>. é <ip>" in masked and "@" not in masked


def test_span_model_finds_unannounced_secrets(on_disk):
    random.seed(2)

    def secret():
        return "".join(random.choice("0123456789abcdef") for _ in range(40))

    rows = [(i, f"some text token = \"{secret()}\" more") for i in range(150)]
    rows += [(500 + i, f"see file-name-of-part-{i:04d}-here now") for i in range(150)]
    docs = on_disk(rows)
    model = personal.train_span_model(docs)
    tests = on_disk([(1, f'he wrote "{secret()}" there'), (2, "see file-name-of-part-9999-here now")])
    got = {r.doc_id: len(r.found) for r in personal.with_spans(tests, model, "checked", "found").collect()}
    assert got == {1: 1, 2: 0}


def test_toxicity_on_held_out_rows(spark, on_disk, odd_rows):
    random.seed(4)
    words = [f"w{c}{d}" for c in "abcdefghij" for d in "klmnopqrst"]
    rows = [(i, " ".join(random.choices(words, k=80) + ["badword"] * (i % 4 == 0))) for i in range(1200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    docs = on_disk(rows)
    model = toxicity.train_toxicity_model(docs, labels)
    got = toxicity.score_toxicity(docs.where("doc_id >= 800"), model).collect()
    assert np.mean([r.toxic == (r.doc_id % 4 == 0) for r in got]) > 0.99
    assert toxicity.drop_toxic(on_disk(odd_rows), model).count() == len(odd_rows)
    none = toxicity.train_toxicity_model(docs, labels.limit(0))
    assert toxicity.drop_toxic(docs, none).count() == len(rows)


def test_a_capped_sample_gives_about_the_same_limit(spark, on_disk):
    random.seed(8)
    # Made-up texts: one marked word is in toxic texts only, the other one in some clean texts too.
    plain = [f"w{c}" for c in "abcdefghijklmnopqrst"]
    rows = []
    for i in range(12_000):
        marked = random.choices(["awful", "mildly", "quite"], (4, 6, 0) if i % 4 == 0 else (0, 2, 8))
        rows.append((i, " ".join(random.sample(plain, 8) + marked)))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    docs = on_disk(rows)
    every, capped = (toxicity.train_toxicity_model(docs, labels, n) for n in (12_000, 600))
    # The limits lie at the same place if they reject the same texts; the chances are those of the whole table.
    measures = F.count_if("toxic"), F.avg("toxic_probability")
    (n, chance), (n_capped, chance_capped) = (toxicity.score_toxicity(docs, m).agg(*measures).first() for m in (every, capped))
    assert abs(n - n_capped) < 0.1 * n and abs(chance - chance_capped) < 0.05


@pytest.mark.parametrize("seed", range(4))
def test_weighted_sample_gives_as_good_a_limit(seed):
    random.seed(seed)
    # Made-up features: toxic rows hold more of the marked ones (20 to 29), and the two kinds overlap.
    toxic = np.arange(12_000) % 4 == 0
    marked = [random.choice((1, 2, 3, 4, 5) if t else (0, 0, 0, 0, 1, 1, 2, 3)) for t in toxic]
    features = [np.array(random.sample(range(20), 8) + random.sample(range(20, 30), n)) for n in marked]
    few = np.sort(np.r_[np.flatnonzero(toxic)[:1000], np.flatnonzero(~toxic)[:1000]])
    every = toxicity.fit_and_calibrate(features, toxic)
    capped = toxicity.fit_and_calibrate([features[i] for i in few], toxic[few], 9.0, 3.0)

    def f1(model):
        rejected = model.above(np.array([model.weights[f].sum() for f in features]))[:, 0] >= model.reject_at
        return 2 * (rejected & toxic).sum() / (rejected.sum() + toxic.sum())

    assert f1(every) > 0.6 and f1(capped) > f1(every) - 0.03


def test_limit_never_parts_equal_chances():
    chance, toxic = np.array([0.9, 0.5, 0.5, 0.5, 0.5, 0.1]), np.array([True, True, False, False, False, False])
    assert toxicity.best_limit(chance, toxic) == 0.7
    assert toxicity.best_limit(chance, toxic, 0.1) == 0.3
    assert toxicity.best_limit(chance, toxic & False) == math.inf


def test_few_labelled_rows_leave_clean_documents(spark, small_dir):
    documents, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    kept = toxicity.drop_toxic(documents, toxicity.train_toxicity_model(documents, labels))
    known = labels.groupBy("toxic").count().collect()
    left = dict(kept.join(labels, "doc_id").groupBy("toxic").count().collect())
    assert left[0] >= dict(known)[0] - 2 and left.get(1, 0) <= dict(known)[1] / 2


def test_thresholds_stay_in_order():
    random.seed(6)
    features = [np.array(sorted(random.sample(range(20), 5))) for _ in range(600)]
    grades = np.array([min(3, int((f < 8).sum())) for f in features])
    model = toxicity.fit_ordinal(features, grades, 4, buckets=20)
    expected = model.above(np.array([model.weights[f].sum() for f in features])).sum(axis=1)
    assert (np.diff(model.thresholds) > 0).all() and np.corrcoef(expected, grades)[0, 1] > 0.9
