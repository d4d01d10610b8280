"""Words and shingles of many texts at once, as numpy arrays over Arrow buffers.

A word is a run of characters other than space, tab, line breaks, vertical tab
and form feed.  Words become 64-bit hashes, shingles are hashes of five words
in a row; a text of one to four words has one shingle, an empty text none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# A slice takes up to sixty times its size while it is worked on.
SLICE_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WEIGHTS = np.array(
    [0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB],
    dtype=np.uint64,
)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_ANY_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_VALUES = _ANY_BYTE.copy()
_BYTE_VALUES[_IS_SPACE] = 0
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of the hash base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each value starts and ends; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(ends):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose texts hold about ``most_bytes``; a longer text comes alone."""
    _, ends = utf8(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(ends, ends[start] + most_bytes, "right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


class RunningHash:
    """Hashes of any byte ranges of a run of texts; equal bytes have equal hashes."""

    def __init__(self, column: pa.Array):
        self.data, self.ends = utf8(column)
        up, self._down = _powers_up_to(len(self.data) + 1)
        self._sums = np.append(np.uint64(0), np.cumsum(_ANY_BYTE[self.data] * up[:-1]))

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._down[start]


class Words:
    """Words of a run of texts: byte position and hash of each, and each text's range of words."""

    def __init__(self, column: pa.Array):
        self.data, self.ends = utf8(column)
        n = len(self.data)
        space = _IS_SPACE[self.data]
        first = ~space
        if n:
            after = space[:-1].copy()
            edges = self.ends[1:-1]
            after[edges[(edges > 0) & (edges < n)] - 1] = True
            first[1:] &= after
        self.starts = np.flatnonzero(first)
        self.ranges = np.searchsorted(self.starts, self.ends)
        if len(self.starts):
            up, down = _powers_up_to(n)
            sums = np.add.reduceat(_BYTE_VALUES[self.data] * up, self.starts)
            self.hashes = mix(sums * down[self.starts])
        else:
            self.hashes = np.zeros(0, np.uint64)

    def byte_ends(self) -> np.ndarray:
        """The byte position after the last byte of each word."""
        stop = np.flatnonzero(np.append(_IS_SPACE[self.data], True))
        to_space = stop[np.searchsorted(stop, self.starts)]
        text = np.searchsorted(self.ends, self.starts, "right")
        return np.minimum(to_space, self.ends[text])

    def _sums(self) -> np.ndarray:
        padded = np.append(self.hashes, np.zeros(SHINGLE_WORDS, np.uint64))
        sums = np.zeros(len(self.hashes), np.uint64)
        for k, weight in enumerate(_WEIGHTS):
            sums += padded[k : k + len(sums)] * weight
        return sums

    def windows(self) -> np.ndarray:
        """For each word the hash of five words from it on, also where they reach into the next text."""
        return mix(self._sums())

    def stretches(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash for each of the word ranges from ``start`` to before ``end``."""
        up, down = _powers_up_to(len(self.hashes) + 1)
        sums = np.append(np.uint64(0), np.cumsum(self.hashes * up[:-1]))
        return mix((sums[end] - sums[start]) * down[start])

    def shingles(self) -> tuple[np.ndarray, np.ndarray]:
        """Shingle hashes of all texts in order, and each text's range of them."""
        counts, sums = np.diff(self.ranges), self._sums()
        for text in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
            a, b = self.ranges[text], self.ranges[text + 1]
            sums[a] = (self.hashes[a:b] * _WEIGHTS[: b - a]).sum(dtype=np.uint64)
        sizes = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
        ranges = np.append(0, np.cumsum(sizes))
        at = np.arange(ranges[-1]) + np.repeat(self.ranges[:-1] - ranges[:-1], sizes)
        return mix(sums[at]), ranges
