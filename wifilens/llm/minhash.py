"""Circulant MinHash signatures: two permutations stand in for a hundred.

The first permutation scatters a set over the 64-bit numbers; the second, shifted
circularly by k places, gives coordinate k as its smallest value over the set.
"""

from __future__ import annotations

import numpy as np

from wifilens.llm.common import mix64

BANDS, ROWS = 24, 4     # at a similarity of 0.75 a pair misses all bands once in 9,000 times, at 0.8 once in 300,000
_FIRST, _LAST = np.uint64(0xD1342543DE82EF95), np.uint64(0xAF251AF3B0F025B5)
_SHIFTS = (np.arange(BANDS * ROWS, dtype=np.uint64) * _FIRST)[:, None]
_BLOCK = 1024


def signature(items: np.ndarray) -> np.ndarray:
    """The smallest value of the shifted second permutation, for every shift."""
    scattered = mix64(items + np.uint64(0x632BE59BD9B4E019)) * _FIRST
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(items), _BLOCK):
        values = scattered[at:at + _BLOCK] + _SHIFTS     # equals (first permutation + k) * _FIRST
        values ^= values >> np.uint64(32)
        values *= _LAST
        np.minimum(least, values.min(axis=1), out=least)
    return least


def coordinates(items: np.ndarray) -> np.ndarray:
    """The signature with 16 bits for each coordinate; a band of four then has 64."""
    return signature(items).astype(np.uint16)


def band_matches(same: np.ndarray) -> np.ndarray:
    """Which bands agree in full, from the agreement of coordinates (pairs by coordinates)."""
    return same.reshape(len(same), BANDS, ROWS).all(axis=2)


def set_prints(items: np.ndarray) -> tuple[int, int]:
    """128 bits that equal sets share and others don't."""
    a, b = mix64(items), mix64(items ^ np.uint64(0x5851F42D4C957F2D))
    return (int(a.sum(dtype=np.uint64).view(np.int64)), int(b.sum(dtype=np.uint64).view(np.int64)))
