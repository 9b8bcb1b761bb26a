"""Vectorised 64-bit hashes of the words and shingles of many texts at once.

Texts are taken as UTF-8 bytes.  A word is a maximal run of bytes other than
space and tab to carriage return; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _FOLDED[97:123]


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(max(1, n), base, dtype=np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


@lru_cache(maxsize=1)
def _usual_powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse for a slice; made in each worker, too large to send."""
    return _powers(_BASE, SLICE_BYTES), _powers(pow(_BASE, -1, 2**64), SLICE_BYTES)


class RangeHashes:
    """Hashes of any byte ranges of ``data``, equal for equal bytes wherever they stand."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = _CODES):
        n = len(data)
        if n <= SLICE_BYTES:
            forward, self.backward = _usual_powers()
        else:
            forward, self.backward = _powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n)
        self.total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(codes[data] * forward[:n], out=self.total[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.backward[start])


def byte_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of consecutive texts with their start offsets, at most ``limit`` bytes at a time.

    A text longer than ``limit`` comes alone.  Null texts are empty.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and for each text the index of its first word (one more at the end).

    ``between`` tells for each byte value whether it stands between words.
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    inside = ~between[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    borders = offsets[:-1][np.diff(offsets) > 0]
    opens[borders] = inside[borders]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | opens[1:]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return RangeHashes(data, _FOLDED).between(start, end), np.searchsorted(start, offsets)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of ``width`` words as sorted hashes.

    A text of fewer words is one shingle; a text without words has none.
    """
    for data, offsets in byte_slices(texts):
        words, first = word_hashes(data, offsets)
        rolled = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for k in range(width):
            rolled = rolled * np.uint64(_BASE) + words[k:k + len(rolled)]
        rolled = mix(rolled)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= width:
                yield np.unique(rolled[a:b - width + 1])
            elif b > a:
                short = 0
                for h in words[a:b].tolist():
                    short = (short * _BASE + h) % 2**64
                yield mix(np.array([short ^ (b - a)], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)
