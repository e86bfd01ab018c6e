"""Whole batches of texts as numpy arrays: bytes, words and word hashes.

Texts come as Arrow string arrays.  Words are runs of bytes other than space and
``\\t \\n \\v \\f \\r``; A-Z counts as a-z.  A word's hash is a polynomial of its bytes
over 64-bit integers, so one pass of array arithmetic hashes every word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BASE = pow(0x9E3779B97F4A7C15, 3, 1 << 64) | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)

_bytes = np.arange(256)
IS_SPACE = (_bytes == 32) | ((_bytes >= 9) & (_bytes <= 13))
LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)
_CODES = (LOWER.astype(np.uint64) + np.uint64(1)) * np.uint64(0x94D049BB133111EB)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    h = (h ^ (h >> np.uint64(31))) * _MIX
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Texts:
    """Some consecutive texts of a batch: ``data[bounds[i]:bounds[i + 1]]`` is text ``i``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every word, in order."""
        gap = np.ones(len(self.data) + 1, bool)
        gap[:-1] = IS_SPACE[self.data]
        after_gap = np.ones(len(self.data) + 1, bool)
        after_gap[1:] = gap[:-1]
        begins = after_gap.copy()
        begins[self.bounds] = True  # a word never runs on into the next text
        starts = np.flatnonzero(begins & ~gap)
        closes = gap.copy()
        closes[self.bounds] = True
        ends_at = np.flatnonzero(closes)
        ends = ends_at[np.searchsorted(ends_at, starts, side="right")]
        return starts, ends, np.searchsorted(self.bounds, starts, side="right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte ranges; equal bytes but for A-Z against a-z give equal hashes."""
        n = len(self.data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_CODES[self.data] * _powers(_BASE, n), out=sums[1:])
        return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, n + 1)[starts] + (ends - starts).astype(np.uint64))


def texts_of(column: pa.Array | pa.ChunkedArray) -> Iterator[Texts]:
    """Split an Arrow string column into runs of texts of about a megabyte; null texts are empty."""
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        chunk = chunk.cast(pa.large_string()).fill_null("")
        if not len(chunk):
            continue
        _, offsets, data = chunk.buffers()
        bounds = np.frombuffer(offsets, np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        at = 0
        while at < len(chunk):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + CHUNK_BYTES, side="right")) - 1)
            to = min(to, len(chunk))
            yield Texts(at, data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at])
            at = to
