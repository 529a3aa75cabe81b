"""Near duplicates and repeated passages against brute force."""

import collections
import random

import numpy as np

from trafficlens.llm import simhash, suffixes


def _brute_groups(rows):
    prints = [simhash.simhash(t) for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= simhash.RADIUS:
                    group[i] = group[j] = min(group[i], group[j])
    least = collections.defaultdict(list)
    for g, (i, _) in zip(group, rows):
        least[g] += [] if i is None else [i]
    return sorted((str(i), f"{p:016x}", min(least[g], default=None)) for (i, _), p, g in zip(rows, prints, group))


def _varied(n, seed=1):
    random.seed(seed)
    words = [f"w{i}" for i in range(300)]
    base = [random.choice(words) for _ in range(400)]
    rows = []
    for i in range(n):
        own = base[:] if i % 2 else [random.choice(words) for _ in range(60)]
        own[i % len(own)] = "changed"
        rows.append((i + 10, " ".join(own)))
    return rows


def test_groups_equal_brute_force(on_disk, odd_rows):
    rows = odd_rows + _varied(60)
    got = simhash.group_near_duplicates(on_disk(rows)).collect()
    assert sorted((str(r.doc_id), f"{r.fingerprint % 2**64:016x}", r.component_id) for r in got) == _brute_groups(rows)


def test_one_row_of_each_group_stays(on_disk, odd_rows):
    docs = on_disk(odd_rows + _varied(20))
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == simhash.group_near_duplicates(docs).select("component_id", "fingerprint").distinct().groupBy("component_id").count().count()


def test_bit_planes_find_what_counting_finds():
    values = np.random.default_rng(0).integers(0, 2**63, 200, dtype=np.uint64)
    values[100:] = values[:100] ^ np.uint64(5)
    for radius in (0, 1, 2, 5):
        masks = simhash.within_radius(simhash.bit_planes(values), values, radius)
        near = np.unpackbits(masks.view(np.uint8), axis=1, bitorder="little")[:, :200].astype(bool)
        assert (near == (np.bitwise_count(values[:, None] ^ values[None, :]) <= radius)).all()


def test_empty_tables(on_disk):
    empty = on_disk([(1, "a")]).limit(0)
    assert simhash.group_near_duplicates(empty).count() == 0
    assert suffixes.remove_repeated_passages(empty).count() == 0


def _brute_cut(rows, length):
    texts = [(t or "").encode() for _, t in rows]
    seen = collections.Counter(d[i : i + length] for d in texts for i in range(len(d) - length + 1))
    result = []
    for (i, _), data in zip(rows, texts):
        gone = np.zeros(len(data) + 1, dtype=bool)
        for k in range(len(data) - length + 1):
            if seen[data[k : k + length]] > 1:
                gone[k : k + length] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        result.append((str(i), len(data), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), kept))
    return sorted(result)


def test_repeated_passages_equal_brute_force(on_disk, odd_rows):
    random.seed(3)
    passage = " ".join(random.choice(["alpha", "beta", "gamma", "delta"]) for _ in range(60))
    own = [" ".join(str(random.random()) for _ in range(20)) for _ in range(12)]
    rows = [(i, t) for i, t in odd_rows if i != 6] + [(6, "word " * 300)]
    rows += [(20 + n, a + passage[n * 7 :] + a[:50] + "é" * n) for n, a in enumerate(own)]
    for length, batches in ((50, 3), (200, 2)):
        got = suffixes.remove_repeated_passages(on_disk(rows), length, batches).collect()
        found = sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in got)
        assert found == _brute_cut(rows, length)
