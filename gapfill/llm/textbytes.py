"""Whole columns of text as flat UTF-8 bytes, for use inside Spark tasks.

Python loops over words cost microseconds each; these helpers find words and
hash any substring of a batch with a few numpy passes. Null texts are empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 4 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
WORD_SPACE = np.zeros(256, dtype=bool)
WORD_SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of an Arrow column, and the offset of each text."""
    column = column.cast(pa.large_string()).fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(data: np.ndarray, offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes: first, last + 1, their bytes, their offsets."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, to, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits; one to one."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        p = np.full(1 << bits, base, dtype=np.uint64)
        p[0] = 1
        return np.multiply.accumulate(p)

    return series(BASE), series(pow(BASE, -1, 1 << 64))


class Hasher:
    """Hashes of any substrings of ``data``, from one pass over it."""

    def __init__(self, data: np.ndarray):
        powers, self.back = _powers(max(22, int(len(data)).bit_length()))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each maximal run of ``inside`` bytes that stays in one
    text, and the number of such runs of each text."""
    n = len(inside)
    if not n:
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(len(offsets) - 1, dtype=np.int64)
    first = np.zeros(n + 1, dtype=bool)
    first[offsets] = True
    start = inside.copy()
    start[1:] &= ~inside[:-1] | first[1:n]
    end = inside.copy()
    end[:-1] &= ~inside[1:] | first[1:n]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words, and each text's number of them.

    Letters A-Z are lower-cased. A text with fewer words has its whole
    sequence as its one shingle; a text without words has none.
    """
    data = LOWER[data]
    starts, ends, words = spans(~WORD_SPACE[data], offsets)
    h = Hasher(data)(starts, ends)
    bounds = np.concatenate([[0], np.cumsum(words)])
    rolled = np.zeros(max(0, len(h) - size + 1), dtype=np.uint64)
    for k in range(size):
        rolled = mix(rolled + h[k : k + len(rolled)])
    out, counts = [], np.zeros(len(words), dtype=np.int64)
    for i, n in enumerate(words):
        if n >= size:
            s = np.sort(rolled[bounds[i] : bounds[i] + n - size + 1])
            s = s[np.concatenate([[True], s[1:] != s[:-1]])]
        elif n:
            s = np.full(1, n, dtype=np.uint64)
            for x in h[bounds[i] : bounds[i + 1]]:
                s = mix(s + x)
        else:
            continue
        out.append(s)
        counts[i] = len(s)
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64), counts


def list_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Flat values as an Arrow column of lists with the given lengths."""
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pa.array(values))
