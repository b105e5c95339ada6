"""Whole texts as flat NumPy arrays, so that Arrow batches are worked on without a loop per word.

A *word* is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text that are worked on at once; a longer single text is one slice.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_MASK = (1 << 64) - 1
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


class Texts(NamedTuple):
    """Consecutive texts: the symbols of all of them, and where each begins (one entry more than texts)."""

    first: int
    symbols: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Begin, end and text number of each word."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray


def utf8_slices(column, limit=SLICE_BYTES):
    """Yield the UTF-8 bytes of an Arrow string column in slices of about ``limit`` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Texts(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def is_space(symbols):
    """True where a symbol separates words."""
    return (symbols == 32) | ((symbols >= 9) & (symbols <= 13))


def find_words(texts: Texts) -> Words:
    """All words of the texts; none crosses from one text to the next."""
    n = len(texts.symbols)
    inside = np.zeros(n + 1, bool)
    inside[:n] = ~is_space(texts.symbols)
    edge = np.zeros(n + 1, bool)
    edge[texts.offsets] = True
    begins = inside[:n] & edge[:n]
    begins[1:] |= inside[1:n] & ~inside[: n - 1]
    ends = inside[:n] & (edge[1:] | ~inside[1:])
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(texts.offsets, starts, "right") - 1)


def mix(h):
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


#: A fixed random 64-bit value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x2545F4914F6CDD1D))
#: The same, with A-Z read as a-z.
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]


def _power(kind, base, n):
    known = _powers.get(kind)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 4096), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= 4 * SLICE_BYTES:
            _powers[kind] = known
    return known[:n]


def span_hasher(values):
    """A function (starts, ends) -> 64-bit hashes of those stretches of ``values`` (one 64-bit value per symbol)."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _power("up", _BASE, n), out=sums[1:])
    down = _power("down", _INVERSE, n + 1)

    def hashes(starts, ends):
        return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    return hashes


def per_text(values, texts: Texts):
    """Sums of per-symbol ``values`` for each text."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[texts.offsets[1:]] - sums[texts.offsets[:-1]]


def word_windows(word_hashes, words: Words, size):
    """(hash, text number, first word number) of each run of ``size`` words within one text."""
    n = len(word_hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _BASE + word_hashes[k : k + n]
    same = np.flatnonzero(words.text[:n] == words.text[size - 1 :])
    return mix(total[same]), words.text[same], same
