"""A wavelet matrix: a token sequence as succinct bit-planes.

One plane holds one bit of every token, the highest first; behind each plane the tokens
with a 0 there come before those with a 1. With the number of ones before any position
(rank) and the position of any one (select), a single token, the number of times a token
occurs and the place of each occurrence are found without unpacking the sequence.
"""

from __future__ import annotations

import struct

import numpy as np
import zstandard

MAGIC = b"WVM1"
WORD = 512


class WaveletMatrix:
    """``planes`` are packed bits, most significant first in each byte; ``size`` tokens."""

    def __init__(self, size: int, planes: list[np.ndarray]) -> None:
        self.size, self.planes = size, planes
        self._ranks = [np.concatenate(([0], np.cumsum(np.bitwise_count(_padded(p)).reshape(-1, WORD // 8).sum(axis=1, dtype=np.int64)))) for p in planes]
        self._zeros = [size - int(r[-1]) for r in self._ranks]

    @classmethod
    def build(cls, tokens: np.ndarray) -> WaveletMatrix:
        depth = max(1, int(tokens.max()).bit_length()) if len(tokens) else 1
        planes, rest = [], tokens.astype(np.uint16 if depth <= 16 else np.uint32)
        for level in range(depth - 1, -1, -1):
            ones = (rest >> level & 1).astype(bool)
            planes.append(np.packbits(ones))
            rest = np.concatenate([rest[~ones], rest[ones]])
        return cls(len(tokens), planes)

    def tokens(self) -> np.ndarray:
        """The whole sequence."""
        rest = np.zeros(self.size, np.uint32)
        for level, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane, count=self.size).astype(bool)
            zeros = self._zeros[-1 - level]
            above = np.empty(self.size, np.uint32)
            above[~ones] = rest[:zeros]
            above[ones] = rest[zeros:] | np.uint32(1 << level)
            rest = above
        return rest

    def _rank(self, level: int, i: int) -> int:
        """Ones of a plane before position i."""
        block, bits = divmod(i, WORD)
        part = self.planes[level][block * WORD // 8:i // 8 + 1]
        inside = int(np.bitwise_count(part[:bits // 8]).sum())
        if i % 8:
            inside += int(part[bits // 8] >> (8 - i % 8)).bit_count()
        return int(self._ranks[level][block]) + inside

    def _select(self, level: int, bit: int, k: int) -> int:
        """Position of the k-th (from 0) one or zero of a plane."""
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            ones = self._rank(level, middle + 1)
            if (ones if bit else middle + 1 - ones) > k:
                high = middle
            else:
                low = middle + 1
        return low

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.size:
            raise IndexError(i)
        token = 0
        for level in range(len(self.planes)):
            ones = self._rank(level, i)
            bit = self._rank(level, i + 1) - ones
            token = token << 1 | bit
            i = self._zeros[level] + ones if bit else i - ones
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        for level in range(len(self.planes)):
            a, b = self._rank(level, start), self._rank(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, end = self._zeros[level] + a, self._zeros[level] + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often the token occurs before position ``end``."""
        if token >> len(self.planes):
            return 0
        a, b = self._range(token, self.size if end is None else end)
        return b - a

    def find(self, token: int, k: int = 0) -> int:
        """Position of the token's k-th occurrence, from 0."""
        if not 0 <= k < self.count(token):
            raise ValueError(f"token {token} has no occurrence {k}")
        at = self._range(token, self.size)[0] + k
        for level in range(len(self.planes) - 1, -1, -1):
            bit = token >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, bit, at - self._zeros[level] if bit else at)
        return at

    def to_bytes(self) -> bytes:
        packed = [zstandard.compress(p.tobytes(), 1) for p in self.planes]
        return b"".join([MAGIC, struct.pack("<QI", self.size, len(packed)), *(struct.pack("<Q", len(p)) for p in packed), *packed])

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        if data[:4] != MAGIC:
            raise ValueError("not a wavelet matrix")
        size, depth = struct.unpack_from("<QI", data, 4)
        lengths = struct.unpack_from(f"<{depth}Q", data, 16)
        at, planes = 16 + 8 * depth, []
        for n in lengths:
            planes.append(np.frombuffer(zstandard.decompress(data[at:at + n]), np.uint8))
            at += n
        return cls(size, planes)


def _padded(plane: np.ndarray) -> np.ndarray:
    return np.concatenate([plane, np.zeros(-len(plane) % (WORD // 8), np.uint8)])
