"""Several different segmentations of a text into SentencePiece ids, drawn at random.

Training on varied segmentations makes a model robust to how words are cut.
A text's possible segmentations form a lattice. Each gets a Gumbel-perturbed
log-probability; the ``samples`` highest are a sample without replacement. The
search finds them in order without listing the others: it keeps sets of
segmentations, each with the highest perturbed value in it, and opens the best
one. That value can be drawn top-down, since the backward sums over the lattice
give the weight of all ways to go on.

Many texts are searched at once: every step is an array operation over all of them.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trafficlens.llm.tables import read_documents

MODEL_FILE = "piece_bpe_32k.model"
SAMPLES = 4
SEED = 7
# Characters without a piece of their own are spelt in bytes, at the weight of a rare piece.
BYTE_WEIGHT = -15.0
# Texts are searched together until they hold this many characters.
CHARACTERS_AT_ONCE = 2_000_000
# Which choices of a place are used up is kept in the bits of one integer.
LONGEST_PIECE = 63
# Each position of a text has a random state of its own, this far from the one before.
STATE_STEP = np.uint64(0x9E3779B97F4A7C15)
# Which pairs of characters stand side by side in a piece is kept in a table of hashes.
PAIR_HASHES = 2**22


@dataclass
class Sample:
    ids: list[int]
    log_probability: float
    # Logarithm of the chance that a sample of this size holds the segmentation.
    log_inclusion: float


@dataclass
class Drawn:
    """Samples of several texts; the ids of all samples lie end to end."""

    text: np.ndarray
    number: np.ndarray
    ids: np.ndarray
    n_ids: np.ndarray
    log_probability: np.ndarray
    log_inclusion: np.ndarray


@dataclass
class Lattice:
    """Choices of the next piece at every place of some units, and at their ends, where there are none."""

    unit_start: np.ndarray
    first: np.ndarray
    choices: np.ndarray
    piece: np.ndarray
    # How far a choice leads, and its number among those at its place.
    step: np.ndarray
    rank: np.ndarray
    log_chance: np.ndarray
    # Of all other choices at the same place together.
    log_others: np.ndarray
    # The chances of all choices before each one, added up, and then the sum of all.
    sums: np.ndarray

    def left(self, place: np.ndarray, taken: np.ndarray) -> tuple[np.ndarray, ...]:
        """The choices at some places: row, rank and log-chance (none if taken), and where each row starts."""
        n = self.choices[place]
        starts = np.cumsum(n) - n
        row = np.repeat(np.arange(len(place)), n)
        rank = np.arange(len(row)) - starts[row]
        used = (taken[row] >> rank) & 1 == 1
        return row, rank, np.where(used, -np.inf, self.log_chance[self.first[place][row] + rank]), starts

    def walk(self, at: np.ndarray, place: np.ndarray, state: np.ndarray, draw: int, path: np.ndarray) -> None:
        """Choose pieces from some places to the ends of their units, and note each in ``path``."""
        while len(at):
            pick = self.first[place]
            goal = self.sums[pick] + _uniform(state, draw)
            low = np.flatnonzero(self.sums[pick + 1] < goal)
            goal, low_pick = goal[low], pick[low]
            last = low_pick + self.choices[place[low]] - 1
            going = np.flatnonzero(low_pick < last)
            while len(going):
                low_pick[going] += 1
                on = (self.sums[low_pick[going] + 1] < goal[going]) & (low_pick[going] < last[going])
                going = going[on]
            pick[low] = low_pick
            path[at] = pick
            go = self.step[pick]
            place = place + go
            more = np.flatnonzero(self.choices[place])
            go, place = go[more], place[more]
            at, state = at[more] + go, state[more] + go.astype(np.uint64) * STATE_STEP


def default_model() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _uniform(state: np.ndarray, draw: int) -> np.ndarray:
    """Numbers between 0 and 1 that depend on the states and the number of the draw alone."""
    x = state + np.uint64(draw * 0xD1342543DE82EF95 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(12)) * 2.0**-52 + 2.0**-53


def _runs(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers from each start up to its end, one run after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _pair_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * np.uint32(40503) + right) % np.uint32(PAIR_HASHES)


class PieceSampler:
    """Draws segmentations with the pieces of a model file.

    A piece's probability falls with its rank in the vocabulary (Zipf's law), so
    frequent and long pieces win most of the time.
    """

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self._spelt: list[tuple[int, ...]] = []
        self._weights: list[float] = []
        self._lengths: list[int] = []
        # Unknown characters that have come up so far, with their numbers.
        self._characters: dict[int, int] = {}
        self._known: tuple[np.ndarray, ...] | None = None
        # What each id stands for, in bytes.
        surfaces = [self._surface(i) for i in range(self.model.get_piece_size())]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        numbers: dict[str, int] = {}
        for i in range(self.model.get_piece_size()):
            if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i)):
                piece = self.model.id_to_piece(i)
                numbers[piece] = self._add((i,), -math.log(max(0.0, -self.model.get_score(i)) + 3.0), len(piece))
        if max(self._lengths) > LONGEST_PIECE:
            raise ValueError(f"{model_file} has pieces of more than {LONGEST_PIECE} characters")
        # A tree of all beginnings of pieces: (beginning, next character) leads to a longer one.
        nodes = {"": 0}
        for piece in numbers:
            for n in range(1, len(piece) + 1):
                nodes.setdefault(piece[:n], len(nodes))
        branches = sorted((nodes[s[:-1]] << 21 | ord(s[-1]), node, numbers.get(s, -1)) for s, node in nodes.items() if s)
        branches = np.array(branches, dtype=np.int64).reshape(-1, 3)
        # A hash table of the branches; one whose slot is taken goes to the next free slot.
        self._slot_bits = max(4, int(len(branches)).bit_length() + 2)
        self._branches, self._nodes, self._pieces = np.full((3, 2**self._slot_bits), -1, dtype=np.int64)
        slots = self._slots(branches[:, 0])
        while len(branches):
            free = np.flatnonzero(self._branches[slots] < 0)
            self._branches[slots[free]] = branches[free, 0]
            placed = self._branches[slots] == branches[:, 0]
            self._nodes[slots[placed]], self._pieces[slots[placed]] = branches[placed, 1:].T
            branches, slots = branches[~placed], (slots[~placed] + 1) % len(self._branches)
        pairs = np.array([[ord(a), ord(b)] for a, b in {p[i : i + 2] for p in numbers for i in range(len(p) - 1)}], "<u4")
        self._joined = np.zeros(PAIR_HASHES, dtype=bool)
        self._joined[_pair_hash(*pairs.reshape(-1, 2).T)] = True

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * STATE_STEP) >> np.uint64(64 - self._slot_bits)).astype(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The slots of some branches; a branch that does not exist gets an empty slot."""
        slots = self._slots(keys)
        held = self._branches[slots]
        other = np.flatnonzero((held != keys) & (held >= 0))
        while len(other):
            slots[other] = (slots[other] + 1) % len(self._branches)
            held = self._branches[slots[other]]
            other = other[(held != keys[other]) & (held >= 0)]
        return slots

    def _add(self, ids: tuple[int, ...], weight: float, length: int) -> int:
        self._spelt.append(ids)
        self._weights.append(weight)
        self._lengths.append(length)
        return len(self._spelt) - 1

    def _spell(self, character: int) -> int:
        """The number of a character that is spelt in bytes."""
        if character not in self._characters:
            ids = tuple(self.model.piece_to_id(f"<0x{b:02X}>") for b in chr(character).encode())
            self._characters[character] = self._add(ids, BYTE_WEIGHT * len(ids), 1)
        return self._characters[character]

    def _tables(self) -> tuple[np.ndarray, ...]:
        """By a piece's number: its length, weight, where its ids start and how many it has; then all ids."""
        if self._known is None or len(self._known[0]) < len(self._spelt):
            n_ids = np.fromiter(map(len, self._spelt), np.int64, len(self._spelt))
            ids = np.fromiter(chain.from_iterable(self._spelt), np.int32, n_ids.sum())
            self._known = np.array(self._lengths), np.array(self._weights), np.cumsum(n_ids) - n_ids, n_ids, ids
        return self._known

    def _surface(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.encode()

    def _units(self, codes: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Cut characters at the borders and between any two that stand side by side in no piece.

        Returns where each unit starts, its number, and the different units.
        """
        starts = np.ones(len(codes), dtype=bool)
        # Two pairs with the same hash may leave a unit longer than need be, which changes no chances.
        starts[1:] = ~self._joined[_pair_hash(codes[:-1], codes[1:])]
        starts[borders] = True
        unit_at = np.flatnonzero(starts)
        limits = pa.py_buffer(np.append(unit_at, len(codes)) * codes.itemsize)
        units = pa.Array.from_buffers(pa.large_binary(), len(unit_at), [None, limits, pa.py_buffer(codes)])
        units = units.dictionary_encode()
        return unit_at, units.indices.to_numpy(), units.dictionary

    def _lattice(self, units: pa.Array) -> Lattice:
        # Each unit's characters, then a place for its end.
        _, limits, characters = units.buffers()
        limits = np.frombuffer(limits, np.int64, len(units) + 1) // 4
        sizes = np.diff(limits) + 1
        codes = np.zeros(sizes.sum(), dtype=np.int64)
        inside = np.arange(limits[-1]) + np.repeat(np.arange(len(units)), sizes - 1)
        codes[inside] = np.frombuffer(characters, "<u4", limits[-1])
        to_end = np.repeat(np.cumsum(sizes) - 1, sizes) - np.arange(len(codes))
        at = np.flatnonzero(to_end)
        node = np.zeros(len(at), dtype=np.int64)
        places, found = [], []
        depth = 0
        while len(at):
            branch = self._find(node << 21 | codes[at + depth])
            number = self._pieces[branch]
            if depth == 0:
                rare = np.flatnonzero(number < 0)
                characters, which = np.unique(codes[at[rare]], return_inverse=True)
                number[rare] = np.array([self._spell(c) for c in characters.tolist()], dtype=np.int64)[which]
            some = np.flatnonzero(number >= 0)
            places.append(at[some])
            found.append(number[some])
            depth += 1
            longer = np.flatnonzero((self._branches[branch] >= 0) & (to_end[at] > depth))
            at, node = at[longer], self._nodes[branch[longer]]
        choices = np.zeros(len(codes), dtype=np.int64)
        for some in places:
            choices[some] += 1
        first = np.cumsum(choices) - choices
        place = np.repeat(np.arange(len(codes)), choices)
        # Long pieces first: they are chosen most often.
        piece = np.zeros(len(place), dtype=np.int64)
        free = first.copy()
        for some, number in zip(places[::-1], found[::-1]):
            piece[free[some]] = number
            free[some] += 1
        lengths, weights, *_ = self._tables()
        step, log = lengths[piece], weights[piece]

        # The weight of all ways from a place to the unit's end, by the distance to that end.
        distance = to_end[place]
        # Sorting is much faster for numbers of 16 bits.
        order = np.argsort(distance.astype(np.uint16) if sizes.max(initial=0) < 2**16 else distance, kind="stable")
        limits = np.cumsum(np.bincount(distance, minlength=1))
        from_, to, weight = place[order], (place + step)[order], log[order]
        starts = np.flatnonzero(np.diff(from_, prepend=-1))
        firsts = np.searchsorted(starts, limits)
        below = np.zeros(len(choices))
        for a, b, i, j in zip(limits[:-1], limits[1:], firsts[:-1], firsts[1:]):
            below[from_[starts[i:j]]] = np.logaddexp.reduceat(weight[a:b] + below[to[a:b]], starts[i:j] - a)
        log_chance = np.minimum(log + below[place + step] - below[place], 0.0)
        chance = np.exp(log_chance)
        with np.errstate(divide="ignore"):
            log_others = np.log1p(-chance)
        sums = np.concatenate([[0.0], np.cumsum(chance)])
        # Small numbers take little room, so more of the tables stays in the processor's cache.
        rank = (np.arange(len(place)) - first[place]).astype(np.int8)
        choices, step = choices.astype(np.int8), step.astype(np.int8)
        lattice = Lattice(np.cumsum(sizes) - sizes, first, choices, piece, step, rank, log_chance, log_others, sums)
        # Close to 1 the difference is inexact, so the others are summed up.
        near = np.flatnonzero(chance > 0.99)
        if len(near):
            _, _, logs, starts = lattice.left(place[near], np.int64(1) << (near - first[place[near]]))
            log_others[near] = np.logaddexp.reduceat(logs, starts)
        return lattice

    def sample_texts(self, texts: list[str], seeds: list[int], samples: int) -> Drawn:
        """At most ``samples`` different segmentations of each text, the highest perturbed value first.

        A text with fewer segmentations returns them all. The empty text has one,
        without ids. A text's samples depend on it and its seed alone.
        """
        return self.sample_normalized(self.model.normalize(texts), seeds, samples)

    def sample_normalized(self, texts: list[str], seeds: list[int], samples: int) -> Drawn:
        """Like ``sample_texts``, for normalized texts."""
        # All texts lie end to end, each with one more position at its end.
        n_texts = len(texts)
        lengths = np.fromiter(map(len, texts), np.int64, n_texts) + 1
        text_end = np.cumsum(lengths)
        text_at = text_end - lengths
        codes = np.frombuffer("".join([t + "\n" for t in texts]).encode("utf-32-le"), dtype="<u4")
        unit_at, units, distinct = self._units(codes, np.concatenate([text_at, text_end - 1]))
        inside = np.ones(len(unit_at), dtype=bool)
        inside[np.searchsorted(unit_at, text_end - 1)] = False
        unit_at, units = unit_at[inside], units[inside]
        last_unit = np.searchsorted(unit_at, text_end)
        lattice = self._lattice(distinct)
        unit_place = lattice.unit_start[units]
        origin = np.array(seeds, dtype=np.uint64) - text_at.astype(np.uint64) * STATE_STEP
        unit_state = np.repeat(origin, np.diff(last_unit, prepend=0)) + unit_at.astype(np.uint64) * STATE_STEP

        # Sets of segmentations still to open: those that share a found one up to a
        # position and take none of the choices there that are used up.
        value = np.full((n_texts, samples), -np.inf)
        source, position, taken = (np.zeros((n_texts, samples), dtype=np.int64) for _ in range(3))
        # For each sample: where its pieces start, which choices they are, and each text's first piece.
        paths: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        found_texts, log_probabilities = [], []
        texts_now, forks = np.arange(n_texts), text_at
        top = -np.log(-np.log(_uniform(np.array(seeds, dtype=np.uint64), 0)))
        while len(texts_now) and len(paths) < samples:
            draw = 4 * len(paths) + 1
            path = np.full(len(codes), -1, dtype=np.int32)
            if not paths:
                lattice.walk(unit_at, unit_place, unit_state, draw + 1, path)
            else:
                texts_now = np.flatnonzero(value[:, 0] > -np.inf)
                if not len(texts_now):
                    break
                top, used, forks = value[texts_now, 0], taken[texts_now, 0], position[texts_now, 0]
                # Keep the shared part, choose anew at the fork, and go on freely after it.
                for earlier in np.unique(source[texts_now, 0]):
                    same = source[texts_now, 0] == earlier
                    cut, pick, starts = paths[earlier]
                    shared = _runs(starts[texts_now[same]], np.searchsorted(cut, forks[same]))
                    path[cut[shared]] = pick[shared]
                next_unit = np.searchsorted(unit_at, forks, side="right")
                place = unit_place[next_unit - 1] + forks - unit_at[next_unit - 1]
                state = origin[texts_now] + forks.astype(np.uint64) * STATE_STEP
                row, rank, logs, starts = lattice.left(place, used)
                noise = _uniform(state[row] ^ (rank.astype(np.uint64) << np.uint64(32)), draw)
                noisy = logs - np.log(-np.log(noise))
                best = np.flatnonzero(noisy == np.maximum.reduceat(noisy, starts)[row])
                chosen = np.zeros(len(forks), dtype=np.int64)
                chosen[row[best]] = rank[best]
                path[forks] = lattice.first[place] + chosen
                used = used | (np.int64(1) << chosen)
                after = lattice.step[path[forks]]
                more = np.flatnonzero(lattice.choices[place + after])
                free = _runs(next_unit, last_unit[texts_now])
                lattice.walk(
                    np.concatenate([(forks + after)[more], unit_at[free]]),
                    np.concatenate([(place + after)[more], unit_place[free]]),
                    np.concatenate([(state + after.astype(np.uint64) * STATE_STEP)[more], unit_state[free]]),
                    draw + 1,
                    path,
                )

            cut = np.flatnonzero(path >= 0)
            pick = path[cut].astype(np.int64)
            starts, ends = np.searchsorted(cut, text_at), np.searchsorted(cut, text_end)
            own = np.append(lattice.log_chance[pick], 0.0)
            found_texts.append(texts_now)
            log_probabilities.append(np.where(ends > starts, np.add.reduceat(own, starts), 0.0)[texts_now])

            # What is left of the opened set falls into one set for each piece of the new path.
            start = np.cumsum(own) - own
            first_of, fork_at, end = starts[texts_now], np.searchsorted(cut, forks), ends[texts_now]
            rest_at_fork = None
            if paths:
                _, _, logs, first_left = lattice.left(place, used)
                rest_at_fork = np.logaddexp.reduceat(logs, first_left)

            def sets(end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
                """The sets that are not empty, up to some ends: piece, row and logarithm of the chance."""
                some, row = _runs(fork_at, end), np.repeat(np.arange(len(end)), end - fork_at)
                rest = lattice.log_others[pick[some]]
                if rest_at_fork is not None:
                    rest[np.cumsum(end - fork_at) - (end - fork_at)] = rest_at_fork
                open_ = np.flatnonzero(rest > -np.inf)
                some, row = some[open_], row[open_]
                return some, row, rest[open_] + (start[some] - start[first_of][row])

            # A draw adds between -4 and 37 to a set's logarithm, and staying below ``top`` takes off at
            # most log 2 from the lesser of the two. So a path's first sets rule out those far behind them.
            _, row, middle = sets(np.minimum(fork_at + 8 * samples, end))
            at_row = np.searchsorted(row, np.arange(len(end) + 1))
            many = np.flatnonzero(np.diff(at_row) >= samples)
            if len(many):
                least = middle[_runs(at_row[many], at_row[many] + samples)].reshape(-1, samples).min(axis=1)
                least = np.minimum(least - 4, top[many]) - 38 + start[first_of[many]]
                end[many] = np.clip(np.searchsorted(-start, -least, side="right"), fork_at[many] + 1, end[many])
            some, row, middle = sets(end)
            at = cut[some]
            bits = np.int64(1) << lattice.rank[pick[some]].astype(np.int64)
            if paths:
                value[texts_now, 0] = -np.inf
                bits = np.where(at == forks[row], used[row], bits)
            # The highest value of each set, given that it lies below the one just found.
            state = origin[texts_now[row]] + at.astype(np.uint64) * STATE_STEP
            noise = np.log(-np.log(_uniform(state, draw + 2)))
            best = middle - np.logaddexp(middle - top[row], noise)
            self._keep_best(texts_now[row], best, (at, bits), len(paths), value, (position, taken), source)
            paths.append((cut, pick, starts))
        return self._collect(lattice, paths, found_texts, log_probabilities, value[:, 0])

    @staticmethod
    def _keep_best(text, best, new, number, value, held, source) -> None:
        """Merge new sets, in order of their texts, into the best ones held for each text."""
        width = value.shape[1]
        starts = np.flatnonzero(np.diff(text, prepend=-1))
        if not len(starts):
            found = np.zeros((0, 0), dtype=np.int64)
            texts = text[:0]
        else:
            texts, sizes = text[starts], np.diff(starts, append=len(text))
            run = np.repeat(np.arange(len(starts)), sizes)
            found = np.full((len(starts), min(width, int(sizes.max()))), -1)
            left = best.copy()
            for i in range(found.shape[1]):
                hits = np.flatnonzero((left == np.maximum.reduceat(left, starts)[run]) & (left > -np.inf))
                found[run[hits], i] = hits
                left[found[run[hits], i]] = -np.inf
        rows = np.arange(len(value))[:, None]
        extra = np.full((len(value), found.shape[1]), -1)
        extra[texts] = found
        is_new = extra >= 0
        every = np.concatenate([value, np.where(is_new, best[extra] if len(best) else -np.inf, -np.inf)], axis=1)
        order = np.argsort(-every, axis=1, kind="stable")[:, :width]
        value[:] = every[rows, order]
        for table, column in zip((*held, source), (*new, None)):
            added = np.full(extra.shape, number) if column is None else column[extra] if len(column) else extra
            table[:] = np.concatenate([table, added], axis=1)[rows, order]

    def _collect(self, lattice, paths, found_texts, log_probabilities, limit) -> Drawn:
        _, _, ids_at, n_spelt, spelt = self._tables()
        first_id, n_ids = spelt[ids_at[lattice.piece]], n_spelt[lattice.piece].astype(np.int8)
        ids, counts = [], []
        for (_, pick, starts), texts in zip(paths, found_texts):
            n = n_ids[pick]
            own = first_id[pick]
            ends = np.arange(len(pick) + 1)
            long = np.flatnonzero(n > 1)
            if len(long):
                own = np.repeat(own, n)
                ends = np.concatenate([[0], np.cumsum(n, dtype=np.int64)])
                at = ids_at[lattice.piece[pick[long]]]
                own[_runs(ends[long], ends[long + 1])] = spelt[_runs(at, at + n[long])]
            ids.append(own)
            counts.append(np.diff(ends[starts], append=ends[-1])[texts])
        if not paths:
            none = np.zeros(0, dtype=np.int64)
            return Drawn(none, none, none.astype(np.int32), none, none.astype(float), none.astype(float))
        text, logs = np.concatenate(found_texts), np.concatenate(log_probabilities)
        number = np.repeat(np.arange(1, len(paths) + 1), [len(t) for t in found_texts])
        # 1 - exp(-exp(x)), as a logarithm
        x = np.minimum(logs - limit[text], 700.0)
        with np.errstate(divide="ignore"):
            inclusion = np.where(x < -30, x, np.log(-np.expm1(-np.exp(np.maximum(x, -30)))))
        return Drawn(text, number, np.concatenate(ids), np.concatenate(counts), logs, inclusion)

    def sample(self, text: str, samples: int, seed: int) -> list[Sample]:
        """The samples of a single text; see ``sample_texts``."""
        drawn = self.sample_texts([text], [seed], samples)
        parts = np.split(drawn.ids, np.cumsum(drawn.n_ids)[:-1])
        scores = zip(drawn.log_probability.tolist(), drawn.log_inclusion.tolist())
        return [Sample(ids.tolist(), *score) for ids, score in zip(parts, scores)]

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)

    def restored(self, texts: list[str], drawn: Drawn) -> list[bool]:
        """For each sample, whether its ids decode to the normalized text."""
        return self.restores_normalized(self.model.normalize(texts), drawn)

    def restores_normalized(self, texts: list[str], drawn: Drawn) -> list[bool]:
        """Samples are decoded together: the bytes of their ids are put end to end."""
        plain = [t.encode() for t in texts]
        out = []
        last = np.cumsum(drawn.n_ids)
        for number in np.unique(drawn.number):
            some = np.flatnonzero(drawn.number == number)
            ids = drawn.ids[last[some[0]] - drawn.n_ids[some[0]] : last[some[-1]]]
            _, ends, decoded = self._surfaces.take(pa.array(ids)).buffers()
            decoded = decoded.to_pybytes() if decoded else b""
            after = np.frombuffer(ends, np.int64, len(ids) + 1)[np.cumsum(drawn.n_ids[some])]
            out += [decoded[a:b] == plain[i] for i, a, b in zip(drawn.text[some].tolist(), [0, *after[:-1].tolist()], after.tolist())]
        return out


def _pieces_of_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its texts, the last column, reach ``CHARACTERS_AT_ONCE``."""
    start = held = 0
    for i, size in enumerate(pa.compute.binary_length(batch.column(batch.num_columns - 1)).to_pylist(), 1):
        held += size
        if held >= CHARACTERS_AT_ONCE or i == batch.num_rows:
            yield batch.slice(start, i - start)
            start, held = i, 0


def sample_segmentations(
    rows: DataFrame,
    keys: list[str],
    text: Column,
    model_file: str,
    samples: int = SAMPLES,
    seed: int = SEED,
    check: bool = False,
) -> DataFrame:
    """For each row its keys and ``sample, ids, n_pieces, log_probability, log_inclusion``.

    The draw depends on the seed and the keys alone, so rows with the same keys
    and text get the same samples. A null text counts as empty and has one
    sample without ids. ``decode_ids`` turns the ids back into text. With ``check``, the column
    ``restored`` says whether a sample's ids decode to the normalized text.
    """
    plain = rows.select(*keys, F.coalesce(text.cast("string"), F.lit("")).alias("text_to_cut"))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = PieceSampler(model_file)
        for part in (p for batch in batches for p in _pieces_of_batch(batch)):
            names = zip(*(c.to_pylist() for c in part.columns[:-1]))
            seeds = [xxhash.xxh64_intdigest(repr(key).encode(), seed=seed) for key in names]
            texts = sampler.model.normalize(part.column(part.num_columns - 1).to_pylist())
            drawn = sampler.sample_normalized(texts, seeds, samples)
            ends = pa.array(np.concatenate([[0], np.cumsum(drawn.n_ids)]), pa.int32())
            columns = [
                pa.array(drawn.number, pa.int32()),
                pa.ListArray.from_arrays(ends, pa.array(drawn.ids, pa.int32())),
                pa.array(drawn.n_ids, pa.int32()),
                pa.array(drawn.log_probability),
                pa.array(drawn.log_inclusion),
            ]
            kept = [c.take(pa.array(drawn.text)) for c in part.columns[:-1]]
            names_out = [*keys, "sample", "ids", "n_pieces", "log_probability", "log_inclusion"]
            if check:
                columns.append(pa.array(sampler.restores_normalized(texts, drawn), pa.bool_()))
                names_out.append("restored")
            yield pa.RecordBatch.from_arrays([*kept, *columns], names=names_out)

    types = ", ".join(f"`{k}` {plain.schema[k].dataType.simpleString()}" for k in keys)
    types += ", sample int, ids array<int>, n_pieces int, log_probability double, log_inclusion double"
    return plain.mapInArrow(draw, types + ", restored boolean" * check)


def decode_ids(rows: DataFrame, model_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the text that a column of ids stands for; no ids give the empty text, null gives null."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        for batch in batches:
            texts = [None if i is None else model.decode(i) for i in batch.column(ids).to_pylist()]
            yield batch.append_column(decoded, pa.array(texts, pa.string()))

    return rows.mapInArrow(decode, StructType([*rows.schema.fields, StructField(decoded, StringType())]))


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four segmentations of every document, each decoded again and compared with its text."""
    documents = read_documents(spark, data_dir)
    return sample_segmentations(documents, ["doc_id"], documents["text"], default_model(), check=True)
