"""SentencePiece encoding with sampled segmentations, and decoding.

All ways to spell a text with the model's pieces form a lattice. Every segmentation has a
Gumbel-perturbed log-probability, and the ones with the largest are a sample without
replacement. They are found best first: the lattice's forward sums give the mass of any
set of segmentations, hence the distribution of the largest perturbed value in it. The
best set on the agenda gives the next segmentation; what remains of the set is split at
each of its steps. So only the sampled segmentations are ever spelled out.

The model's merge ranks stand for piece probabilities by Zipf's law. The lattice is cut
before every run of blanks and between letters and signs or digits, where no piece of the
model crosses.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache
from itertools import islice
from typing import Tuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillroll.llm.words import mix, slices

SAMPLES = 2
SEED = 11
KNOWN_UNITS = 120_000
KNOWN_EDGES = 5_000_000
SLICE = 1 << 18
#: Keeps products of piece weights within the range of doubles; cancels within a unit.
BYTE_SCALE = 1e3
#: Forward sums of longer units are scaled anew after so many bytes.
RESCALED = 32
DECODED_AT_ONCE = 1024
STEPS_PER_UNIT = 128
RESULT = "array<struct<ids:array<int>,log_probability:double,log_inclusion:double>>"

_SIGNS = r"!-@\[-`{-\xa9\xab-\xb9\xbb-\xbf\u2000-\u206f\x00-\x1f"
_UNIT = re.compile(rf" *(?:[^ {_SIGNS}]+|[{_SIGNS}]+)| +")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


class Pieces:
    """The pieces of a SentencePiece model as bytes, with their weights."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.spelled: list[bytes] = []
        self.byte_ids = np.zeros(256, np.int64)
        ranks, ids = [], []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.spelled.append(b"")
            elif model.is_byte(i):
                self.spelled.append(bytes([int(piece[3:5], 16)]))
                self.byte_ids[self.spelled[-1][0]] = i
            else:
                self.spelled.append(piece.replace("▁", " ").encode())
                ids.append(i)
                ranks.append(max(0.0, -model.get_score(i)))
        hashes, self.begins = _spell_hashes([self.spelled[i] for i in ids])
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(ids)[order]
        self.slots = np.searchsorted(self.hashes, np.arange(1 << 20, dtype=np.uint64) << np.uint64(44)).astype(np.int32)
        share = 1 / (np.array(ranks)[order] + 3)
        self.weights = share / share.sum()
        self.least = float(self.weights.min()) / 4
        self.longest = max(map(len, self.spelled))
        self.table = pa.array(self.spelled, pa.binary())

    def find(self, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are those of pieces, and the slots of these pieces."""
        slot, last = self.slots[hashed >> np.uint64(44)].astype(np.int64), len(self.hashes) - 1
        np.minimum(slot, last, out=slot)
        # Few pieces share the top bits of their hash.
        behind = np.flatnonzero(self.hashes[slot] < hashed)
        while len(behind := behind[slot[behind] < last]):
            slot[behind] += 1
            behind = behind[self.hashes[slot[behind]] < hashed[behind]]
        hit = np.flatnonzero(self.hashes[slot] == hashed)
        return hit, slot[hit]

    def decode(self, ids: list[int]) -> str:
        """The text that the ids spell, without the blank that encoding put before it."""
        return b"".join(map(self.spelled.__getitem__, ids))[1:].decode("utf-8", "replace")

    def texts(self, ids: pa.ListArray) -> list[str | None]:
        """What ``decode`` gives for each list of ids; None for a null."""
        spelled = self.table.take(ids.flatten())
        _, offsets, data = spelled.buffers()
        sizes = np.array(ids.value_lengths().fill_null(0))
        at = np.frombuffer(offsets, np.int32)[np.concatenate(([0], np.cumsum(sizes)))].tolist() if len(spelled) else [0] * (len(ids) + 1)
        whole = data.to_pybytes() if len(spelled) else b""
        return [whole[a + 1:b].decode("utf-8", "replace") if known else None for a, b, known in zip(at[:-1], at[1:], ids.is_valid().to_pylist())]


def _spell_hashes(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each piece, and by the top 20 bits of a hash whether a piece may begin so."""
    data, size = np.frombuffer(b"".join(pieces), np.uint8), np.array([len(p) for p in pieces])
    first = np.cumsum(size) - size
    rolling, hashes, begins = np.zeros(len(pieces), np.uint64), np.zeros(len(pieces), np.uint64), np.zeros(1 << 20, bool)
    for n in range(1, int(size.max()) + 1):
        at = np.flatnonzero(size >= n)
        rolling[at] = rolling[at] * _BASE + _BYTES[data[first[at] + n - 1]]
        hashes[at] = mix(rolling[at])
        begins[hashes[at] >> np.uint64(44)] = True
    return hashes, begins


class _Grown:
    """An array that values are appended to."""

    def __init__(self, kind: type) -> None:
        self._held, self.size = np.zeros(1 << 16, kind), 0

    def append(self, values: np.ndarray) -> None:
        while self.size + len(values) > len(self._held):
            self._held = np.concatenate([self._held, np.zeros_like(self._held)])
        self._held[self.size:self.size + len(values)] = values
        self.size += len(values)

    def keep(self, at: np.ndarray) -> None:
        """Keep only the values at these places."""
        self._held, self.size = np.concatenate([self._held[at], np.zeros(1 << 16, self._held.dtype)]), len(at)

    @property
    def values(self) -> np.ndarray:
        return self._held[:self.size]


class Lattice:
    """Lattices of many units (words with the blank before them, signs) in common arrays.

    A node is a place in a unit. Each edge that ends there is a piece, with the share of
    the node's forward sum that comes through it and the sum of the shares before it.
    """

    def __init__(self, path: str) -> None:
        self.pieces = _pieces(path)
        # A new unit gets the next number when it is looked up.
        self.known: defaultdict[str, int] = defaultdict()
        self.known.default_factory = self.known.__len__
        self.uses = np.zeros(0, np.int64)
        self._grown = {name: _Grown(kind) for name, kind in (
            ("last", np.int32), ("first", np.int32), ("start", np.int32), ("piece", np.int32), ("share", np.float32), ("below", np.float64), ("log_rest", np.float32))}
        self._grown["first"].append(np.zeros(1, np.int32))
        self._show()

    def _show(self) -> None:
        self.last, self.first, self.start, self.piece, self.share, self.below, self.log_rest = (x.values for x in self._grown.values())

    def _forget_rare(self) -> None:
        """Keep the lattices of the units used most, up to half of what may be held."""
        begin = np.concatenate(([0], self.last[:-1] + 1))
        nodes, edge = self.last + 1 - begin, self.first[begin]
        edges = self.first[self.last + 1] - edge
        order = np.argsort(-self.uses, kind="stable")[:KNOWN_UNITS // 2]
        kept = np.sort(order[np.cumsum(edges[order], dtype=np.int64) <= KNOWN_EDGES // 2])
        nodes, edges = nodes[kept], edges[kept]
        fewer_nodes = begin[kept] - (np.cumsum(nodes) - nodes)
        fewer_edges = edge[kept] - (np.cumsum(edges) - edges)
        at = np.repeat(fewer_edges, edges) + np.arange(edges.sum())
        for name in ("start", "piece", "share", "below", "log_rest"):
            self._grown[name].keep(at)
        self._grown["start"].values[:] -= np.repeat(fewer_nodes, edges).astype(np.int32)
        self._grown["first"].keep(np.repeat(fewer_nodes, nodes) + np.arange(nodes.sum()))
        self._grown["first"].values[:] -= np.repeat(fewer_edges, nodes).astype(np.int32)
        self._grown["first"].append(np.array([len(at)], np.int32))
        self._grown["last"].keep(kept)
        self._grown["last"].values[:] -= fewer_nodes.astype(np.int32)
        self._show()
        # Old uses count for less than new ones.
        self.uses = self.uses[kept] // 2
        names = list(self.known)
        self.known.clear()
        self.known.update((names[i], n) for n, i in enumerate(kept.tolist()))

    def learn(self, units: list[str]) -> None:
        """Add the lattices of new units: last node, edges by end node, shares."""
        raw = [u.encode() for u in units]
        data = np.frombuffer(b"".join(raw), np.uint8)
        size = np.array([len(x) for x in raw])
        unit = np.repeat(np.arange(len(raw)), size)
        begin = np.cumsum(size) - size
        place = np.arange(len(data)) - begin[unit]
        left = size[unit] - place
        leads = data & 0xC0 != 0x80
        found, rolling, p = [], np.zeros(len(data), np.uint64), self.pieces
        single = np.zeros(len(data), bool)
        width = np.where(data < 0x80, 1, np.where(data < 0xE0, 2, np.where(data < 0xF0, 3, 4)))
        at = np.flatnonzero(leads)
        for n in range(1, p.longest + 1):
            at = at[left[at] >= n]
            if not len(at):
                break
            rolling[at] = rolling[at] * _BASE + _BYTES[data[at + n - 1]]
            hashed = mix(rolling[at])
            on = p.begins[hashed >> np.uint64(44)]
            at, hashed = at[on], hashed[on]
            hit, slot = p.find(hashed)
            where = at[hit]
            single[where[width[where] == n]] = True
            found.append((where, np.full(len(where), n), p.ids[slot], p.weights[slot] * BYTE_SCALE**n))
        # Characters that are no piece are spelled in bytes.
        spelled = np.maximum.accumulate(np.where(leads, np.arange(len(data)), 0)) if len(data) else np.zeros(0, np.int64)
        bare = np.flatnonzero(~single[spelled])
        found.append((bare, np.ones(len(bare), np.int64), p.byte_ids[data[bare]], np.full(len(bare), p.least * BYTE_SCALE)))
        where, length, piece, weight = (np.concatenate(x) for x in zip(*found))

        node = begin + np.arange(len(raw))
        start = where + unit[where]
        end = start + length
        order = np.argsort((place[where] + length).astype(np.int16 if size.max() < 1 << 15 else np.int64), kind="stable")
        start, end, piece, weight, depth = start[order], end[order], piece[order], weight[order], (place[where] + length)[order]
        sums = np.zeros(len(data) + len(raw))
        sums[node] = 1
        share = np.zeros(len(start))
        cuts = np.searchsorted(depth, np.arange(1, depth.max() + 2 if len(depth) else 1))
        for reached, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]), start=1):
            through = sums[start[a:b]] * weight[a:b]
            np.add.at(sums, end[a:b], through)
            share[a:b] = through / sums[end[a:b]]
            if reached % RESCALED == 0:
                # Later edges start at most one piece back.
                recent = node[size > reached][:, None] + np.arange(max(0, reached - p.longest), reached + 1)
                sums[recent] /= sums[recent].max(axis=1, keepdims=True)
        order = np.argsort(end, kind="stable")
        start, end, piece = start[order], end[order], piece[order]
        share = share[order]
        first = np.concatenate(([0], np.cumsum(np.bincount(end, minlength=len(sums)))))
        kept = share.astype(np.float32).astype(np.float64)
        before = np.cumsum(kept) - kept
        many = np.diff(first)[end] > 1
        least = np.ones(len(sums))
        np.minimum.at(least, end, share)
        rest = np.where(many, np.maximum(1 - share, least[end]), 0)
        nodes, edges = len(self.first) - 1, len(self.start)
        self._grown["first"].size -= 1
        with np.errstate(divide="ignore"):
            new = {"last": node + size + nodes, "first": first + edges, "start": start + nodes, "piece": piece, "share": share,
                   "below": before - before[first[end]], "log_rest": np.log(rest)}
        for name, values in new.items():
            self._grown[name].append(values)
        self._show()

    def units(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The units of all texts, as numbers, and how many each text has."""
        if len(self.known) > KNOWN_UNITS or len(self.start) > KNOWN_EDGES:
            self._forget_rare()
        found, counts = [], []
        for text in texts:
            own = _UNIT.findall(" " + text) if text else []
            found += own
            counts.append(len(own))
        before = len(self.known)
        numbers = np.fromiter(map(self.known.__getitem__, found), np.int64, len(found))
        if fresh := len(self.known) - before:
            self.learn([*islice(reversed(self.known), fresh)][::-1])
        uses = np.bincount(numbers, minlength=len(self.known))
        uses[:before] += self.uses
        self.uses = uses
        return numbers, np.array(counts, np.int64)

    def walk(self, node: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path from each node back to its unit's start: edges and steps of each path."""
        steps, found, step = np.zeros(len(node), np.int64), [], 0
        active = np.arange(len(node))
        while True:
            behind = self.first[node + 1]
            on = np.flatnonzero(behind > self.first[node])
            if not len(on):
                break
            if len(on) < len(active):
                active, behind, key = active[on], behind[on], key[on]
            if step and step % STEPS_PER_UNIT == 0:
                # The keys that follow belong to the next unit.
                key = mix(key + np.uint64(step))
            draw = _uniform(key + np.uint64(step % STEPS_PER_UNIT))
            # The last edge is the longest piece and mostly the likeliest; nothing is below the first.
            edge = behind - 1
            open_ = np.flatnonzero(draw <= self.below[edge])
            while len(open_):
                edge[open_] -= 1
                open_ = open_[draw[open_] <= self.below[edge[open_]]]
            found.append((active, edge))
            steps[active] += 1
            node = self.start[edge]
            step += 1
        edges = np.empty(int(steps.sum()), np.int64)
        begin = np.cumsum(steps) - steps
        for k, (path, edge) in enumerate(found):
            edges[begin[path] + k] = edge
        return edges, steps


def _uniform(key: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1, decided by their keys."""
    drawn = (mix(key * _BASE + np.uint64(1)) >> np.uint64(11)).astype(np.float64)
    drawn += 0.5
    drawn *= 2.0**-53
    return drawn


def _depth(log_mass: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Gumbel variables at ``log_mass``, with the sign changed: the least belongs to the largest."""
    with np.errstate(divide="ignore"):
        return np.log(-np.log(_uniform(key))) - log_mass


class _Sample:
    """One sampled segmentation of a text and the sets of others that branch off it."""

    def __init__(self, lattice: Lattice, edges: np.ndarray, owner: np.ndarray, value: float, key: int, fixed: int = 0, out: tuple[int, ...] = ()) -> None:
        """``fixed`` steps are shared with an earlier sample; ``out`` edges are excluded at the next."""
        self.edges, self.owner, self.value, self.key, self.fixed, self.out = edges, owner, value, key, fixed, out
        before = np.concatenate(([0.0], np.cumsum(np.log(lattice.share[edges]), dtype=np.float64)))
        self.log_probability = float(before[-1])
        mass = before[fixed:-1] + lattice.log_rest[edges[fixed:]]
        if out:
            others = lattice.share[_siblings(lattice, int(edges[fixed]), (*out, int(edges[fixed])))].sum()
            mass[0] = before[fixed] + np.log(others) if others else -np.inf
        self.depths = _depth(mass, np.uint64(key) + np.arange(len(mass), dtype=np.uint64))

    def bound(self) -> float:
        """The largest perturbed value in the sets that branch off, given that it is at most this sample's."""
        return -float(np.logaddexp(-self.value, self.depths.min(initial=np.inf)))


def _siblings(lattice: Lattice, edge: int, out: tuple[int, ...]) -> list[int]:
    """The edges that end where ``edge`` does, without those in ``out``."""
    # A key of another type would convert the whole array on every call.
    node = int(np.searchsorted(lattice.first, lattice.first.dtype.type(edge), "right")) - 1
    return [e for e in range(int(lattice.first[node]), int(lattice.first[node + 1])) if e not in out]


def _key(doc: int, use: int) -> int:
    return int(mix(np.array([(doc * 1_000_003 + use * 7919 + SEED) % (1 << 64)], np.uint64))[0] >> np.uint64(1))


class _Agenda:
    """The samples of one text so far, and where the next one branches off."""

    def __init__(self, lattice: Lattice, units: np.ndarray, first: tuple[np.ndarray, np.ndarray], doc: int) -> None:
        """``first`` is an unconditional walk through all units, the best of them all."""
        self.lattice, self.units, self.doc = lattice, units, doc
        value = float(-np.log(-np.log(_uniform(np.array([_key(doc, 0)], np.uint64))))[0])
        self.found = [_Sample(lattice, first[0], np.repeat(np.arange(len(units)), first[1]), value, _key(doc, 1))]
        self._look()

    def _look(self) -> None:
        tops = [s.bound() for s in self.found]
        self.bound = max(tops)
        self.best = self.found[tops.index(self.bound)]

    def branch(self) -> tuple[np.ndarray, np.ndarray]:
        """Take the best set, choose its first own step; the nodes and keys to walk on from."""
        best, at = self.best, int(self.best.depths.argmin())
        step = best.fixed + at
        self.out = (*(best.out if at == 0 else ()), int(best.edges[step]))
        best.depths[at] = np.inf
        key = _key(self.doc, 2 * len(self.found))
        choices = _siblings(self.lattice, self.out[-1], self.out)
        shares = np.cumsum(self.lattice.share[choices])
        draw = _uniform(np.array([key], np.uint64))[0] * shares[-1]
        self.step, self.chosen = step, choices[min(len(choices) - 1, int(np.searchsorted(shares, draw)))]
        self.unit = int(best.owner[step])
        nodes = np.concatenate(([self.lattice.start[self.chosen]], self.lattice.last[self.units[self.unit + 1:]]))
        return nodes, np.uint64(key) + np.arange(1, len(nodes) + 1, dtype=np.uint64) * np.uint64(STEPS_PER_UNIT)

    def accept(self, more: np.ndarray, steps: np.ndarray) -> None:
        """Add the sample that the walk from ``branch`` completes."""
        edges = np.concatenate([self.best.edges[:self.step], [self.chosen], more])
        owner = np.concatenate([self.best.owner[:self.step], [self.unit], np.repeat(np.arange(self.unit, len(self.units)), steps)])
        self.found.append(_Sample(self.lattice, edges, owner, self.bound, _key(self.doc, 2 * len(self.found) + 1), self.step, self.out))
        self._look()

    def results(self) -> list[tuple[np.ndarray, float, float]]:
        """Each sample's edges in text order, its log-probability and log inclusion probability."""
        result = []
        for s in self.found:
            above = s.log_probability - self.bound
            inclusion = above if above < -30 else float(np.log(-np.expm1(-np.exp(min(above, 700.0)))))
            # Within a unit steps run from its end to its start.
            size = np.bincount(s.owner, minlength=len(self.units))
            ends = np.cumsum(size)
            result.append((s.edges[np.repeat(2 * ends - size - 1, size) - np.arange(len(s.edges))], s.log_probability, inclusion))
        return result


def sampled(lattice: Lattice, docs: list[int | None], texts: list[str | None], samples: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """Up to ``samples`` distinct segmentations of each text; see ``_Agenda.results``."""
    units, counts = lattice.units([t or "" for t in texts])
    ends = np.cumsum(counts)
    keys = np.repeat(np.array([_key(d or 0, 2**20) for d in docs], np.uint64), counts)
    keys += (np.arange(len(units)) - np.repeat(ends - counts, counts)).astype(np.uint64) * np.uint64(STEPS_PER_UNIT)
    walks = _parted(lattice.walk(lattice.last[units], keys), counts)
    agendas = [_Agenda(lattice, units[end - count:end], walk, doc or 0) if count else None for doc, end, count, walk in zip(docs, ends, counts, walks)]
    for _ in range(1, samples):
        open_ = [a for a in agendas if a and a.bound > -np.inf]
        if not open_:
            break
        branches = [a.branch() for a in open_]
        walked = lattice.walk(*(np.concatenate(x) for x in zip(*branches)))
        for agenda, walk in zip(open_, _parted(walked, np.array([len(nodes) for nodes, _ in branches]))):
            agenda.accept(*walk)
    return [a.results() if a else [] for a in agendas]


def _parted(walked: tuple[np.ndarray, np.ndarray], counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """A walk over the units of many texts as one walk for each text."""
    edges, steps = walked
    reached, ends = np.concatenate(([0], np.cumsum(steps))), np.cumsum(counts)
    return [(edges[reached[b - n]:reached[b]], steps[b - n:b]) for b, n in zip(ends.tolist(), counts.tolist())]


@cache
def _pieces(path: str) -> Pieces:
    return Pieces(path)


def segmented(model: str, samples: int = SAMPLES) -> Callable[[Column | str, Column | str], Column]:
    """A column function from doc_id and text to the sampled segmentations (``RESULT``).

    The row's doc_id seeds its sample, so neither batches nor retries change it; a null
    doc_id counts as 0. A text with fewer segmentations has all of them, each with an
    inclusion probability of 1. A null or empty text has none.
    """

    @arrow_udf(RESULT)
    def encode(batches: Iterator[Tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        # One lattice for each task: it goes when the task ends.
        lattice = Lattice(model)
        for doc_id, text in batches:
            # Results leave in slices, so that a whole batch of them is never held.
            for i, j in slices(text, SLICE):
                yield _encoded(lattice, doc_id[i:j], text[i:j], samples)

    return encode


def _encoded(lattice: Lattice, doc_id: pa.Array, text: pa.Array, samples: int) -> pa.Array:
    """The sampled segmentations of some texts, as ``RESULT``."""
    ids, sizes, counts, scores = [np.zeros(0, np.int32)], [], [], []
    for found in sampled(lattice, doc_id.to_pylist(), text.to_pylist(), samples):
        counts.append(len(found))
        for edges, probability, inclusion in found:
            ids.append(lattice.piece[edges])
            sizes.append(len(edges))
            scores.append((probability, inclusion))
    offsets = lambda n: pa.array(np.concatenate(([0], np.cumsum(n))).astype(np.int32))
    scored = np.array(scores, np.float64).reshape(-1, 2)
    pieces = pa.ListArray.from_arrays(offsets(sizes), pa.array(np.concatenate(ids)))
    one = pa.StructArray.from_arrays([pieces, pa.array(scored[:, 0].copy()), pa.array(scored[:, 1].copy())], ["ids", "log_probability", "log_inclusion"])
    return pa.ListArray.from_arrays(offsets(counts), one)


def decoded(model: str) -> Callable[[Column | str], Column]:
    """A column function from an array of ids to its text; null stays null."""

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        pieces, texts = _pieces(model), []
        for i in range(0, len(ids), DECODED_AT_ONCE):
            texts += pieces.texts(ids[i:i + DECODED_AT_ONCE])
        return pa.array(texts, pa.string())

    return decode


def segmentations(docs: DataFrame, model: str, samples: int = SAMPLES) -> DataFrame:
    """doc_id and up to ``samples`` distinct segmentations of every whole text.

    ``model`` is a SentencePiece file that every executor can open.
    """
    return docs.select("doc_id", segmented(model, samples)("doc_id", "text").alias("segmentations"))
