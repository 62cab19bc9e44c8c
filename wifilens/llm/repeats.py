"""Byte windows of a fixed length, dealt to anchors that their own content chooses."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from wifilens.llm.common import mix64, utf8_view

LENGTH = 100            # bytes of a window; a shorter repeat doesn't count
_GRAM = 37              # bytes of an anchor, so that a window has 64 places for one
_PLACES = LENGTH - _GRAM + 1
_PIECE = 1 << 16
_PLACE_BITS = np.uint64((1 << 17) - 1)
_BASE = 0x9E3779B97F4A7C15
_BYTE = mix64(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int) -> np.ndarray:
    steps = np.full(_PIECE + 2 * LENGTH, np.uint64(base), np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWER, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


class Windows:
    """Hashes of any stretch of one piece of a buffer."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * _POWER[:len(data)], dtype=np.uint64, out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self.sums[ends] - self.sums[starts]) * _INVERSE[starts])

    def grams(self, size: int) -> np.ndarray:
        """Hash of every stretch of ``size`` bytes."""
        value = (self.sums[size:] - self.sums[:-size]) * _INVERSE[:len(self.sums) - size]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(29))


def runs(column: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one anchor: row, first window, number of windows, anchor hash and hash of all their bytes.

    A window's anchor is its gram with the smallest hash, the leftmost of equal ones, so that equal windows
    have equal anchors wherever they stand.  Windows never cross rows.  No two windows of a run are equal.
    """
    raw, bounds = utf8_view(column)
    for at in range(int(bounds[0]), int(bounds[-1]), _PIECE):
        stop = min(at + _PIECE + LENGTH - 1, int(bounds[-1]))
        if stop - at < LENGTH:
            continue
        piece = Windows(raw[at:stop])
        grams = piece.grams(_GRAM)
        least = (grams & ~_PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while width < _PLACES:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        starts = np.arange(len(least))
        rows = np.searchsorted(bounds, np.arange(at, at + len(least)), "right") - 1
        inside = np.flatnonzero(starts + at + LENGTH <= bounds[rows + 1])
        if not len(inside):
            continue
        anchors = (least[inside] & _PLACE_BITS).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
        last = np.concatenate((first[1:], [len(inside)])) - 1
        begin, end = inside[first], inside[last]
        row = rows[begin]
        yield row, begin + at - bounds[row], end - begin + 1, grams[anchors[first]], piece.hashes(begin, end + LENGTH)


def stretch_windows(column: pa.Array, rows: np.ndarray, starts: np.ndarray,
                    counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, start and hash of each window in the given runs."""
    raw, bounds = utf8_view(column)
    sizes = counts + LENGTH - 1
    ends = np.cumsum(sizes)
    first = 0
    while first < len(rows):
        before = ends[first] - sizes[first]
        last = max(first + 1, int(np.searchsorted(ends, before + _PIECE, "right")))
        pick = slice(first, last)
        shift = ends[pick] - sizes[pick] - before       # where each run's bytes stand in the piece
        spread = lambda n: np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        piece = Windows(raw[np.repeat(bounds[rows[pick]] + starts[pick], sizes[pick]) + spread(sizes[pick])])
        step = spread(counts[pick])
        at = np.repeat(shift, counts[pick]) + step
        yield np.repeat(rows[pick], counts[pick]), np.repeat(starts[pick], counts[pick]) + step, piece.hashes(at, at + LENGTH)
        first = last
