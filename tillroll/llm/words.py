"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and
carriage return. Work goes through slices of a few MB, so memory follows the slice and
the longest single text, not the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
HASHED_AT_ONCE = 1 << 20
BLANKS = b" \t\n\x0b\x0c\r"

_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[list(BLANKS)] = True
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, HASHED_AT_ONCE + 1)
        steps = [np.full(size, base, np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64))]
        for s in steps:
            s[0] = 1
        grown = tuple(np.multiply.accumulate(s) for s in steps)
        if size > HASHED_AT_ONCE + 1:
            return grown
        _powers = grown
    return _powers


@dataclass
class Words:
    """Words in text order: the row of each, its byte range and a 64-bit hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; a null counts as empty."""
    column = column.fill_null("") if column.null_count else column
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[at[0]:at[-1]], at - at[0]


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes of text each, or one row."""
    _, at = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
        yield first, min(last, len(column))
        first = last


def words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """All words of the rows; ``fold_case`` hashes A-Z as a-z."""
    inside = ~_IS_BLANK[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    begins = inside & (np.concatenate(([True], ~inside[:-1])) | first[:-1])
    ends = inside & (np.concatenate((~inside[1:], [True])) | first[1:])
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    hashed = np.empty(len(start), np.uint64)
    values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + HASHED_AT_ONCE, "right")))
        a, b = start[i], end[j - 1]
        power, inverse = _powers_to(b - a + 1)
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(values[data[a:b]] * power[:b - a], out=sums[1:])
        hashed[i:j] = (sums[end[i:j] - a] - sums[start[i:j] - a]) * inverse[start[i:j] - a]
        i = j
    return Words(row, start, end, mix(hashed))


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start index and hash of every run of ``size`` words within one row."""
    n = len(found.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(found.row[:n] == found.row[size - 1:])
    hashed = np.full(len(at), size, np.uint64)
    for k in range(size):
        hashed = mix(hashed * np.uint64(_BASE) + found.hash[at + k])
    return at, hashed
