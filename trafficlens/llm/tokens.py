"""Token ids of whole documents, with a public tokenizer read from a file."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from trafficlens.llm.tables import free_name, stage_table, text_of

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096
# Words whose ids one Python worker remembers before it starts afresh.
WORDS_REMEMBERED = 1_000_000
# Texts are cut into words together until they hold this many bytes.
TEXT_BYTES = 4 << 20
# Bytes of ids handed to Spark at once.
OUTPUT_BYTES = 16 << 20


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


# Tokenizers that cut texts by this pattern, after these normalizers, never join characters across white space.
CUT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CUT_NORMALIZERS = ["NFC", "Replace", "Lowercase"]


# Letters that stay single letters when they are normalized, whatever follows them.
PLAIN = "A-Za-zÀ-ÖØ-öø-ÿ"


class WordEncoder:
    """Encodes texts word by word and remembers the ids of each word.

    A tokenizer with the settings above drops white space and never joins
    characters across it, nor a plain letter with the punctuation after it. So a
    text's ids are those of its words in order, and each distinct word needs
    encoding only once. Arrow cuts the texts and puts the ids of their words
    together. With any other tokenizer, whole texts are encoded.
    """

    PUNCTUATION = ".,;:!?|#$%&*"

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._known: dict[str, bytes] = {}
        with open(tokenizer_file, encoding="utf-8") as file:
            settings = json.load(file)
        steps = [n["type"] for n in (settings["normalizer"] or {}).get("normalizers", [])]
        cuts = (settings["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0].get("pattern", {}).get("Regex")
        self._by_word = steps == CUT_NORMALIZERS and cuts == CUT_PATTERN
        # The vocabulary spells letters beyond ASCII as one character for each byte.
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._spelling = {c: spell(chr(c))[0][0] for c in range(0xDF, 0x100)}

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        return next(self.encode_all(pa.array([text], pa.string())))

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """``encode`` for each of many texts, in order."""
        if not self._by_word:
            for text in texts:
                yield np.array(self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids, dtype="<u4").tobytes()
            return
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(texts):
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + TEXT_BYTES, side="right")))
            yield from self._encode_words(texts.slice(start, stop - start))
            start = stop

    def _encode_words(self, texts: pa.Array) -> Iterator[bytes]:
        cut = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = cut.flatten().dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        ends = np.frombuffer(ids.buffers()[1], dtype=np.int64)[: len(ids) + 1]
        limits = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(cut).to_numpy())])].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        for a, b in zip(limits[:-1], limits[1:]):
            yield bytes(data[a:b])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """The ids of each word. Case and the punctuation at its end are taken off first, so fewer are encoded."""
        core = pc.utf8_rtrim(words, characters=self.PUNCTUATION)
        lowers = pc.or_(pc.string_is_ascii(core), pc.match_substring_regex(core, f"^[{PLAIN}]+$"))
        parted = pc.match_substring_regex(core, f"[{PLAIN}]$")
        head = pc.if_else(parted, pc.if_else(lowers, pc.utf8_lower(core), core), words).dictionary_encode()
        marks = pc.extract_regex(words, f"(?P<marks>[{self.PUNCTUATION}]*)$").field("marks")
        tail = pc.if_else(parted, marks, "").dictionary_encode()
        both = [self._look_up(part.dictionary).take(part.indices) for part in (head, tail)]
        return pc.binary_join_element_wise(*both, pa.scalar(b"", pa.large_binary()))

    def _look_up(self, parts: pa.Array) -> pa.Array:
        if len(self._known) > WORDS_REMEMBERED:
            self._known = {}
        known = self._known
        names = parts.to_numpy(zero_copy_only=False).tolist()
        new = pa.array([p for p in names if p not in known], pa.string())
        # Lower-case letters need no normalizing or splitting, only the vocabulary's merges.
        letters = pc.match_substring_regex(new, "^[a-zß-öø-ÿ]+$")
        merge, spelling = self._tokenizer.model.tokenize, self._spelling
        for part in new.filter(letters).to_numpy(zero_copy_only=False).tolist():
            found = merge(part if part.isascii() else part.translate(spelling))
            known[part] = b"".join([t.id.to_bytes(4, "little") for t in found])
        rest = new.filter(pc.invert(letters)).to_pylist()
        for part, found in zip(rest, self._tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            known[part] = b"".join([i.to_bytes(4, "little") for i in found.ids])
        return pa.array([known[p] for p in names], pa.large_binary())


def encode_documents(documents: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Write the ids of every document to the shared folder, once, and return that table.

    Columns: ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers, the end
    id included), ``n_tokens``, and the place among the rows of its task:
    ``part`` and ``start_in_part`` (tokens before it there). A null text counts
    as empty and holds the end id alone.
    """
    text = free_name(documents, "text_or_empty")
    plain = documents.select(documents["doc_id"], text_of(documents).alias(text))
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file)
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            first, held, size = 0, [], 0
            for i, ids in enumerate(encoder.encode_all(batch.column(1))):
                held.append(ids + end)
                size += len(held[-1])
                if size < OUTPUT_BYTES and i + 1 < batch.num_rows:
                    continue
                lengths = np.array([len(x) // 4 for x in held], dtype=np.int64)
                starts = start + np.cumsum(lengths) - lengths
                start += int(lengths.sum())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(held)),
                        pa.array(held, pa.binary()),
                        pa.array(lengths),
                        pa.array(np.full(len(held), part, dtype=np.int32)),
                        pa.array(starts),
                    ],
                    names=["doc_id", "ids", "n_tokens", "part", "start_in_part"],
                )
                first, held, size = i + 1, [], 0

    id_type = plain.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, ids binary, n_tokens long, part int, start_in_part long"
    return stage_table(plain.mapInArrow(encode, schema), "tokens")
