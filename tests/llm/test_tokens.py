"""Packing, token files and sampled segmentations: exact round trips."""

import collections
import math
import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from trafficlens.llm import packing, pieces, tokens, wavelet


def _ids(rows):
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer())
    return [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in rows]


EXTRA = [(8, "Don't STOP!!the 3.14 <|endoftext|>. naïve Straße ΑΣ. ét"), (9, "it's 'll x's,.a")]


def test_pieces_put_together_are_the_documents(on_disk, odd_rows):
    rows = odd_rows + EXTRA
    got = packing.pack_documents(on_disk(rows), tokens.default_tokenizer(), sequence_tokens=64).collect()
    sequences = collections.defaultdict(list)
    documents = collections.defaultdict(dict)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.sequence_id * 64 + r.offset - r.start][r.start] = ids
    for number, parts in sequences.items():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == 64 or number == max(sequences)
    found = sorted([t for _, part in sorted(d.items()) for t in part] for d in documents.values())
    assert found == sorted(ids for _, ids in _ids(rows))


def test_every_letter_before_every_mark_has_the_tokenizers_ids():
    encoder, tokenizer = tokens.WordEncoder(tokens.default_tokenizer()), Tokenizer.from_file(tokens.default_tokenizer())
    letters = [c for c in map(chr, range(0x110000)) if c.isalpha()]
    for mark in encoder.PUNCTUATION:
        text = " ".join([f"a{c}{mark}" for c in letters])
        assert encoder.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_many_texts_are_encoded_together(monkeypatch):
    monkeypatch.setattr(tokens, "TEXT_BYTES", 20)
    encoder, tokenizer = tokens.WordEncoder(tokens.default_tokenizer()), Tokenizer.from_file(tokens.default_tokenizer())
    texts = ["", "Été, été. ÉTÉ!", " a  b\nc ", "J\u030c J\u030c, ß. ẞ; don't,", "x" * 50, ""]
    got = list(encoder.encode_all(pa.array(["left out", *texts]).slice(1)))
    assert got == [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert list(encoder.encode_all(pa.array([], pa.string()))) == []


def test_other_tokenizers_encode_whole_texts():
    path = os.path.join(os.path.dirname(tokens.default_tokenizer()), "byte_bpe_50k.json")
    text = "The  mill.\n Été, 'tis"
    want = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(tokens.WordEncoder(path).encode(text), "<u4").tolist() == want


def test_token_files_give_back_every_document(on_disk, odd_rows):
    rows = odd_rows + EXTRA
    shards = wavelet.write_token_shards(on_disk(rows), tokens.default_tokenizer(), shard_tokens=100)
    got = sorted(wavelet.read_token_shards(shards).collect(), key=lambda r: r.start)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    names = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert names == sorted(names)
    want = sorted((str(i), len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in _ids(rows))
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in got) == want


def test_wavelet_matrix_answers_queries():
    ids = np.random.default_rng(1).integers(0, 300, 5000).astype("<u4")
    matrix = wavelet.WaveletMatrix.build(ids)
    assert (matrix.decode() == ids).all() and [matrix.access(i) for i in (0, 77, 4999)] == ids[[0, 77, 4999]].tolist()
    assert matrix.rank(7, 3000) == (ids[:3000] == 7).sum() and matrix.count(100_000) == 0
    assert (matrix.occurrences(7) == np.flatnonzero(ids == 7)).all()


def test_segmentations_are_distinct_and_drawn_by_their_chances():
    sampler = pieces.PieceSampler(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    every = {tuple(s.ids): math.exp(s.log_probability) for s in sampler.sample("then", 1000, 0)}
    assert abs(sum(every.values()) - 1) < 1e-9
    first, held = collections.Counter(), collections.Counter()
    for seed in range(4000):
        drawn = [tuple(s.ids) for s in sampler.sample("then", 2, seed)]
        assert len(set(drawn)) == 2
        first[drawn[0]] += 1
        held.update(drawn)
    for ids, p in every.items():
        both = p + sum(q * p / (1 - q) for other, q in every.items() if other != ids)
        assert abs(first[ids] / 4000 - p) < 0.04 and abs(held[ids] / 4000 - both) < 0.04


def test_segmentations_decode_to_the_text(on_disk, odd_rows):
    docs = on_disk(odd_rows)
    got = pieces.sample_segmentations(docs, ["doc_id"], docs["text"], pieces.default_model(), samples=3)
    got = pieces.decode_ids(got, pieces.default_model()).collect()
    assert {(r.doc_id, r.decoded) for r in got} == {(i, t or "") for i, t in odd_rows}
    assert all(r.log_inclusion <= 0 for r in got)


def test_every_document_is_cut_and_restored(spark, on_disk, odd_rows, tmp_path):
    rows = odd_rows + EXTRA + [(10, "a\u2581b  c ")]
    on_disk(rows).write.parquet(str(tmp_path / "documents.parquet"))
    got = pieces.document_segmentations(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in got} == {i for i, _ in rows} and all(r.restored for r in got)
    sampler = pieces.PieceSampler(pieces.default_model())
    assert sampler.restored(["the old mill"], sampler.sample_texts(["the new mill"], [1], 2)) == [False, False]


def test_a_text_has_the_same_samples_alone_and_among_others():
    sampler = pieces.PieceSampler(pieces.default_model())
    texts = ["", "the old mill", "  two  spaces ", "naïve 😀一\U0001f9ff x", "a" * 300, "the old mill", "\n"]
    together = sampler.sample_texts(texts, [3, 4, 5, 6, 7, 4, 9], 5)
    parts = np.split(together.ids, np.cumsum(together.n_ids)[:-1])
    for i, (text, seed) in enumerate(zip(texts, [3, 4, 5, 6, 7, 4, 9])):
        alone = sampler.sample(text, 5, seed)
        assert [s.ids for s in alone] == [parts[n].tolist() for n in np.flatnonzero(together.text == i)]
        assert len({tuple(s.ids) for s in alone}) == len(alone) == (5 if text.strip() else 1)
        assert {sampler.decode(s.ids) for s in alone} == {text}
    assert len(sampler.sample_texts([], [], 5).text) == 0


def test_later_samples_follow_sampling_without_replacement():
    sampler = pieces.PieceSampler(pieces.default_model())
    every = {tuple(s.ids): math.exp(s.log_probability) for s in sampler.sample("is it", 1000, 0)}
    drawn = sampler.sample_texts(["is it"] * 20_000, list(range(20_000)), 3)
    parts = np.split(drawn.ids, np.cumsum(drawn.n_ids)[:-1])
    seen = collections.Counter((drawn.number[i], tuple(ids.tolist())) for i, ids in enumerate(parts))
    for ids, p in every.items():
        second = sum(q * p / (1 - q) for other, q in every.items() if other != ids)
        third = sum(
            q * r / (1 - q) * p / (1 - q - r)
            for a, q in every.items() for b, r in every.items() if len({a, b, ids}) == 3
        )
        for number, chance in ((1, p), (2, second), (3, third)):
            assert abs(seen[number, ids] / 20_000 - chance) < 0.02


def test_a_word_is_one_unit_whatever_mark_follows():
    sampler = pieces.PieceSampler(pieces.default_model())
    text = "mill.\nmill,\nmill!\nmills"
    starts, numbers, units = sampler._units(np.frombuffer(text.encode("utf-32-le"), "<u4"), np.array([0]))
    found = [u.as_py().decode("utf-32-le") for u in units]
    assert "".join(found[n] for n in numbers) == text and len(starts) == len(numbers)
    assert len(found) == len(set(found)) and {"mill", "mills"} <= set(found)


def test_asking_for_more_samples_keeps_the_first_ones():
    sampler = pieces.PieceSampler(pieces.default_model())
    text = "The old mill, by the river: naïve 😀 foxes jump over lazy dogs. " * 30
    for seed in range(20):
        many = sampler.sample(text, 40, seed)
        assert [s.ids for s in sampler.sample(text, 3, seed)] == [s.ids for s in many[:3]]
        assert len({tuple(s.ids) for s in many}) == 40
