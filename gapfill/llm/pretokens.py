"""Split texts into pre-tokens the way byte-level BPE vocabularies expect.

The result is that of matching this pattern again and again, found for a whole
batch of texts at once:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np

SPACE, LETTER, NUMBER, OTHER = range(4)
#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    first = (unicodedata.category(chr(c))[0] for c in range(0x110000))
    table = np.fromiter(({"L": LETTER, "N": NUMBER}.get(c, OTHER) for c in first), dtype=np.uint8, count=0x110000)
    table[WHITE_SPACE] = SPACE
    return table


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each character's first byte position and code point."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[at]
    point = lead.astype(np.int32)
    for width, low, bits in ((2, 0xC0, 0x1F), (3, 0xE0, 0x0F), (4, 0xF0, 0x07)):
        wide = np.flatnonzero((lead >= low) & (lead < low + bits + 1))
        value = point[wide] & bits
        for k in range(1, width):
            value = (value << 6) | (data[at[wide] + k] & 0x3F)
        point[wide] = value
    return at, point


def pretokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every pre-token, and each text's number of them."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(len(offsets) - 1, dtype=np.int64)
    at, point = code_points(data)
    n = len(at)
    kind = _classes()[point]
    head = np.zeros(n + 1, dtype=bool)  # first character of a text
    head[np.searchsorted(at, offsets)] = True
    blank = kind == SPACE
    run = head[:n].copy()
    run[1:] |= kind[1:] != kind[:-1]
    joined = np.zeros(n, dtype=bool)  # follows a space that belongs to the same token
    joined[1:] = run[1:] & ~head[1:n] & (point[:-1] == 32) & ~blank[1:]
    start = run & ~joined
    # The last white space before other text stands apart from the white space before it.
    start[:-1] |= blank[:-1] & ~blank[1:] & ~head[1:n]

    quote = np.flatnonzero(start & (point == 39) & ~blank)
    text_end = np.append(np.flatnonzero(head[1:]) + 1, n)
    if len(quote):
        end = text_end[np.searchsorted(text_end, quote, "right")]
        padded = np.append(point, [0, 0, 0])
        for tail in CONTRACTIONS:
            hit = quote + len(tail) < end
            for k, letter in enumerate(tail, 1):
                hit &= padded[quote + k] == ord(letter)
            start[quote[hit] + 1] = False
            after = quote[hit] + len(tail) + 1
            after = after[after < end[hit]]
            start[after[kind[after] == LETTER]] = True
    starts = at[start]
    ends = np.append(starts[1:], len(data))
    return starts, ends, np.diff(np.searchsorted(starts, offsets))
