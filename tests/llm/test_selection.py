"""Source audit, importance resampling and page texts against plain versions and made-up pages."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from trafficlens.llm import divergence, main_text, resampling

SCHEMA = "doc_id long, text string, lang string, source string, value string, Rank int, bucket int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up documents of two languages and four sources, one of which holds most rows; odd rows among them."""
    random.seed(5)
    words = ["River", "mill", "über", "x1y", "a-b", "été", "ROAD", "new", "old", "mill", "I'm", "中文"]
    rows = [
        (i, " ".join(random.choices(words, k=random.randrange(60))), random.choice("ed"), random.choice(["a", "a", "a", "b", "ç", None]))
        for i in range(300)
    ]
    odd = [(900, None, None, None), (901, "", "", ""), (902, " .. ", "f", "b"), (902, " .. ", "f", "b"), (903, "mill " * 50_000, "e", "z")]
    return rows + odd


@pytest.fixture(scope="module")
def table(spark, texts):
    return spark.createDataFrame([(*r, "x", 1, 2) for r in texts], SCHEMA).repartition(5)


def test_crc_of_every_word_run_follows_from_prefixes():
    words = ["été".encode(), b"a", b"mill" * 5000, b"9", b"road"]
    expected = [zlib.crc32(b" ".join(words[i : i + n])) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    assert resampling.feature_crcs(words, 3, resampling.CrcShift()).tolist() == expected
    assert resampling.feature_crcs([], 2, resampling.CrcShift()).tolist() == []


def test_draw_equals_a_plain_version(spark, table, texts):
    target = ["the old mill road", None, "mill road by the river"]

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
        return words, [zlib.crc32(r.encode()) % 10_000 for r in runs]

    found = [(i, *features(t)) for i, t, *_ in texts]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for x in target for b in features(x)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    expected = []
    for i, words, f in found:
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected.append([i, len(words), len(f), weight, score, None])
    able = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(able[: 25 * len(able) // 100], 1):
        row[5] = rank
    like = spark.createDataFrame([(x,) for x in target], "text string")
    drawn = resampling.draw_like_target(table, like)
    assert sorted(map(tuple, drawn.collect()), key=str) == sorted(map(tuple, expected), key=str)
    kept = resampling.keep_drawn(table, drawn)
    assert kept.columns == table.columns
    assert {r["doc_id"] for r in kept.collect()} == {r[0] for r in expected if r[5]}


def test_audit_equals_a_plain_version(table, texts):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in texts:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        groups[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    expected = set()
    for lang in docs.keys() | {g[0] for g in groups}:
        terms = [t for t, n in docs[lang].items() if n >= 30]
        here = {s: c for (of, s), c in groups.items() if of == lang}

        def shares(counts):
            total = sum(counts[t] for t in terms) + 5 * len(terms)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in terms}

        q, p = shares(sum(here.values(), Counter())), {s: shares(c) for s, c in here.items()}
        for s in here:
            pairs = [(sum(abs(p[s][t] - p[o][t]) for t in terms), o) for o in here if o != s]
            marks = [(p[s][t] - q[t], t) for t in terms if here[s][t] and p[s][t] > q[t]]
            for part, values in (("pair", pairs), ("term", marks)):
                values.sort(key=lambda v: (-v[0], v[1].encode()))
                expected |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(values, 1)}
    assert set(map(tuple, divergence.audit_sources(table).collect())) == expected


def test_blocks_of_terms_add_up(table, monkeypatch):
    whole = set(map(tuple, divergence.audit_sources(table).collect()))
    monkeypatch.setattr(divergence, "BLOCK_ENTRIES", 7)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 2)
    monkeypatch.setattr(divergence, "TERMS_HELD", 3)
    assert set(map(tuple, divergence.audit_sources(table).collect())) == whole


def test_equal_subtrees_are_one_node_and_huge_counts_stay_exact():
    group, term = np.repeat(np.arange(3), 8), np.tile(np.arange(8), 3)
    counts, levels, roots = divergence.build_trees(group, term, np.tile([4, 9], 12), 3, 3)
    assert len(set(roots.tolist())) == 1 and all(x.shape[1] == 2 for x in levels)  # the zeros and one more
    n, total, n_terms = 7 * 10**14 + 3, 10**15 + 1, 10**6
    assert divergence._shares(np.array([n]), total, n_terms)[0] == 1 + 10**9 * (n + 5) // (total + 5 * n_terms)


def test_empty_tables_give_empty_results(spark, table):
    none = table.limit(0)
    assert divergence.audit_sources(none).count() == 0
    assert resampling.draw_like_target(none, none).count() == 0
    assert none.select(main_text.main_text(none["text"])).count() == 0


NEWS = "The old mill by the river burned down last night, and two people were hurt. Help came at once."
# Made-up pages, each with the text that belongs to its article.
PAGES = {
    f'<body><div id="top"><a href=/>Home</a> <a href=/n>News</a></div><div class="wrap"><div class="story"><h2>Mill &amp; fire</h2><p>{NEWS}'
    f'<p>Short.<ul><li>One</li><li>Two</ul><blockquote>Said&nbsp;so.</blockquote></div><div class="userComments"><p>{NEWS} {NEWS}</p></div>'
    f"</div><div><a href=1>More about mills</a></div><div>Copyright</div>": f"Mill & fire\n{NEWS}\nShort.\nOne\nTwo\nSaid so.",
    f"<header><h1>The Daily</h1><p>{NEWS}</p></header><article><h1>Mill</h1><p>{NEWS}</p></article><aside>{NEWS}</aside><form>{NEWS}</form>": f"Mill\n{NEWS}",
    f'<div class="cookie-notice"><p>{NEWS}</p></div><main class="with-sidebar"><h1>T</h1><p>One\n\t <b>bold</b>ly<br>said.</p></main>': "T\nOne boldly said.",
    f'<div id=content><script>if (a < b) "<p>no</p>"</script><!-- <p>no</p> --><p title="a > b">{NEWS} See <a href=2>a long passage on mills</a>.</div>': f"{NEWS} See a long passage on mills.",
    "plain &lt;text&gt; without tags": "plain <text> without tags",
    "": "",
    " \n <p> </p>": "",
    "<p>cut off <b": "cut off",
}


def test_article_text_of_pages(spark):
    rows = [*PAGES.items(), (None, "")]
    frame = spark.createDataFrame([(h, t, "x") for h, t in rows], "html string, expected string, text string")
    for row in frame.withColumn("found", main_text.main_text(frame["html"])).collect():
        assert row["found"] == row["expected"]


def test_long_and_deep_pages_lose_no_text():
    paragraphs = [f"Line {i}, as said." for i in range(20_000)]
    assert main_text.main_text_of("<article><p>" + "<p>".join(paragraphs)) == "\n".join(paragraphs)
    assert main_text.main_text_of("<div>" * 50_000 + NEWS + "</div>" * 50_000) == NEWS
    assert main_text.main_text_of(NEWS + "<a" * 100_000) == NEWS
