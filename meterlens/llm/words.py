"""Vectorised word splitting and hashing of Arrow text columns.

Words are maximal runs of bytes other than ASCII white space (0x20, 0x09-0x0D).
A batch of texts is split and hashed with a few passes over its UTF-8 buffer, so
no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


@dataclass
class Words:
    """The words of a slice of texts: 64-bit hashes, byte spans and, per text, its first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    data: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        """For every word, the position of its text in the slice."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _byte_codes(lower: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        codes[65:91] = codes[97:123]
    return codes


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@lru_cache(maxsize=2)
def _gaps(punctuation: bool) -> np.ndarray:
    return np.array([i in range(9, 14) or i == 32 or punctuation and i < 128 and not chr(i).isalnum() for i in range(256)])


def split_words(texts: pa.Array, lower: bool = False, punctuation: bool = False, gaps: np.ndarray | None = None) -> Words:
    """Split and hash every text; a null counts as empty.

    ``lower`` folds A-Z to a-z; ``punctuation`` makes ASCII punctuation separate words too.
    ``gaps`` names the bytes that separate words itself, as 256 booleans.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0]:bounds[-1]] if raw is not None and len(texts) else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    n = len(data)
    gap = (_gaps(punctuation) if gaps is None else gaps)[data]
    first = np.ones(n + 1, bool)
    first[1:n] = gap[:-1]
    first[bounds] = True
    last = np.ones(n + 1, bool)  # whether a word that is open ends before this byte
    last[:n] = gap
    last[bounds] = True
    starts = np.flatnonzero(first[:n] & ~gap)
    ends = np.flatnonzero(last[1:] & ~gap) + 1
    size = 1 << max(n - 1, (1 << 21) - 1).bit_length()
    up, down = _powers(size)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_byte_codes(lower)[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds), data)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most ``limit`` text bytes, or one text."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    total, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def distinct(keys: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order, by sorting: for 64-bit keys far faster than ``np.unique``, which hashes them."""
    keys = np.sort(keys)
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    return keys[first]


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive values, by starting position."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + hashes[k:k + n]
    return mix(out)


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of consecutive parts of an array."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])
