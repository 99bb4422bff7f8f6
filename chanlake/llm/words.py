"""Hashes of words and word shingles, computed for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from chanlake.llm.common import mix64, text_bytes

SHINGLE_WORDS = 5
FACTOR = 0x9E3779B97F4A7C15 | 1
_random = np.random.default_rng(2024)
BYTE_VALUES = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]  # A to Z count as a to z
WORD_VALUES = _random.integers(0, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True
_powers: dict[int, np.ndarray] = {}


def _power(base: int, size: int) -> np.ndarray:
    """Powers 0 to ``size - 1`` of an odd number, modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        known = np.full(max(size, 1 << 21), base, np.uint64)
        known[0] = 1
        known = _powers[base] = np.cumprod(known)
    return known[:size]


def word_bounds(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin and end in texts that lie one after the other."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~IS_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[starts] = True
    before = np.concatenate([[False], inside[:-1]])
    return np.flatnonzero(inside & (first | ~before)), np.flatnonzero(before & (first | ~inside))


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column of texts, and the first word of each text."""
    data, starts = text_bytes(column)
    begin, end = word_bounds(data, starts)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _power(FACTOR, len(data)), out=total[1:])
    back = _power(pow(FACTOR, -1, 1 << 64), len(data) + 1)
    hashes = mix64((total[end] - total[begin]) * back[begin] + (end - begin).astype(np.uint64))
    return hashes, np.searchsorted(begin, starts)


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The distinct word shingles of each text, as ascending hashes.

    A text with fewer than SHINGLE_WORDS words has one shingle for all of
    them; a null, empty or blank text has none.
    """
    hashes, firsts = word_hashes(column)
    count = max(len(hashes) - SHINGLE_WORDS + 1, 0)
    rolled = np.zeros(count, np.uint64)
    for i, value in enumerate(WORD_VALUES):
        rolled += hashes[i : i + count] * value
    rolled = mix64(rolled)
    out = []
    for begin, end in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        size = end - begin
        if size >= SHINGLE_WORDS:
            out.append(np.unique(rolled[begin : end - SHINGLE_WORDS + 1]))
        elif size:
            out.append(mix64((hashes[begin:end] * WORD_VALUES[:size]).sum(keepdims=True) + np.uint64(size)))
        else:
            out.append(rolled[:0])
    return out
