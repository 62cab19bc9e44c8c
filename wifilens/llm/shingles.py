"""Sets of word shingles as 64-bit hashes, computed over whole Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from wifilens.llm.common import mix64, row_groups, utf8_view

WORDS = 5
_GROUP_BYTES = 1 << 20
_BASE, _STEP = 0x9E3779B97F4A7C15 | 1, np.uint64(0xC2B2AE3D27D4EB4F)
_BYTE = mix64(np.arange(1, 257, dtype=np.uint64))
_BYTE[65:91] = _BYTE[97:123]                       # A-Z count as a-z
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
# For texts compared by their bare words: all of ASCII but letters and digits parts words.
NO_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


def _power_table(base: int | np.uint64, size: int) -> np.ndarray:
    """Powers 0, 1, 2 ... of an odd number modulo 2**64."""
    known = _powers.get(str(base))
    if known is None or len(known) < size:
        steps = np.full(max(size, 2 * _GROUP_BYTES), np.uint64(base), np.uint64)
        steps[0] = 1
        known = _powers[str(base)] = np.multiply.accumulate(steps)
    return known


def word_hashes(raw: np.ndarray, bounds: np.ndarray, between: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in these texts, in order, and each text's first word (one entry more than texts).

    ``between`` says of each byte value whether it parts words.
    """
    low, high = int(bounds[0]), int(bounds[-1])
    data = raw[low:high]
    letter = ~between[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds - low] = True                       # a text's end also ends a word
    before = np.concatenate(([False], letter))
    after = np.concatenate((letter, [False]))
    starts = np.flatnonzero(after & (~before | cut))
    ends = np.flatnonzero(before & (~after | cut))
    sums = np.concatenate((np.zeros(1, np.uint64),
                           np.cumsum(_BYTE[data] * _power_table(_BASE, len(data) + 1)[:len(data)], dtype=np.uint64)))
    words = (sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data) + 1)[starts]
    return mix64(words), np.searchsorted(starts, bounds - low)


def shingle_sets(column: pa.Array, size: int = WORDS) -> Iterator[np.ndarray]:
    """The distinct shingles of each row; a text with fewer words has one, its whole sequence, or none."""
    raw, bounds = utf8_view(column)
    weights = _power_table(_STEP, size)[:size]
    for first, last in row_groups(bounds, _GROUP_BYTES):
        words, at = word_hashes(raw, bounds[first:last + 1])
        runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for i in range(size):
            runs += words[i:i + len(runs)] * weights[i]
        for a, b in zip(at[:-1], at[1:]):
            if b - a >= size:
                yield np.unique(runs[a:b - size + 1])
            elif b > a:
                whole = (words[a:b] * weights[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield mix64(np.array([whole], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
