"""Normalising text the way a SentencePiece model says, keeping track of where every byte came from."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

SPACE = "▁"        # stands for a space inside pieces


def message_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol buffer message."""
    def number(at):
        value = shift = 0
        while True:
            value |= (message[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if message[at - 1] < 128:
                return value, at
    at = 0
    while at < len(message):
        key, at = number(at)
        if key & 7 == 0:
            value, at = number(at)
        else:
            length, at = {1: (8, at), 5: (4, at)}.get(key & 7) or number(at)
            value, at = message[at:at + length], at + length
        yield key >> 3, value


def settings(model: bytes, part: int) -> dict[int, int | bytes]:
    """A model's settings of one kind; where a setting is repeated, the last one holds."""
    return dict(message_fields(b"".join(v for n, v in message_fields(model) if n == part)))


def read_character_map(compiled: bytes) -> dict[str, str]:
    """All entries of a compiled character map: a double-array trie of UTF-8 keys, then their zero-ended replacements.

    The trie is read level by level.  Of a unit's bits, 0-7 and 31 are its label, bit 8 tells that a key ends there,
    and the rest lead to its children; the unit of an ended key holds the place of its replacement.
    """
    if not compiled:
        return {}
    length = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled, "<u4", length // 4, 4).astype(np.int64)
    texts = compiled[4 + length:]

    def children(unit):
        return (unit >> 10) << ((unit & 512) >> 6)
    found, letters = {}, np.arange(1, 256)
    places, keys = children(units[:1]), [b""]
    while len(places):
        at = places[:, None] ^ letters
        units_at = units[np.minimum(at, len(units) - 1)]
        parent, letter = np.nonzero((units_at & 0x800000FF == letters) & (at < len(units)))
        unit, at = units_at[parent, letter], at[parent, letter]
        keys = [keys[p] + bytes([c + 1]) for p, c in zip(parent, letter)]
        places = at ^ children(unit)
        for i in np.flatnonzero(unit >> 8 & 1):
            start = int(units[places[i]] & 0x7FFFFFFF)
            found[keys[i].decode()] = texts[start:texts.index(b"\0", start)].decode()
    return found


class Normaliser:
    """Applies a model's character map and its rules for spaces.

    At each place the longest key of the map is replaced; characters that begin no key stay.
    """

    def __init__(self, model: bytes):
        rules = settings(model, 3)
        self.map = read_character_map(rules.get(2, b""))
        self.leading_space, self.single_spaces, self.mark_spaces = (bool(rules.get(n, 1)) for n in (3, 4, 5))
        self.longest = max(map(len, self.map), default=0)
        alone = "".join(re.escape(k) for k in self.map if len(k) == 1)
        first, second = ("".join(re.escape(c) for c in sorted({k[i] for k in self.map if len(k) > 1})) for i in (0, 1))
        parts = ([f"[{alone}]"] if alone else []) + ([f"[{first}](?=[{second}])"] if first else [])
        self.key_start = re.compile("|".join(parts)) if parts else None

    def _replace(self, text: str) -> tuple[bytes, np.ndarray]:
        if not self.key_start:
            data = text.encode()
            return data, np.arange(len(data) + 1, dtype=np.int32)
        parts, sources, at, source = [], [], 0, 0

        def add(part: str, new: str | None = None) -> None:
            nonlocal source
            old = len(part.encode())
            parts.append(part.encode() if new is None else new.encode())
            sources.append(source + np.arange(old) if new is None else np.full(len(parts[-1]), source))
            source += old
        while hit := self.key_start.search(text, at):
            add(text[at:hit.start()])
            at = hit.start()
            size = next((n for n in range(self.longest, 0, -1) if text[at:at + n] in self.map and at + n <= len(text)), 0)
            add(text[at:at + max(size, 1)], self.map[text[at:at + size]] if size else None)
            at += max(size, 1)
        add(text[at:])
        return b"".join(parts), np.concatenate([*sources, [source]]).astype(np.int32)

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised text in UTF-8; for each of its bytes, and for its end, the byte of the source where it comes from."""
        data, source = self._replace(text)
        if self.single_spaces:
            space = np.frombuffer(data, np.uint8) == 32
            kept = ~(space & np.concatenate([[True], space[:-1]]))
            if len(kept) and space[-1]:
                kept[np.flatnonzero(kept)[-1:]] = False         # a closing space, of which one was left
            kept = np.flatnonzero(kept)
            end = source[kept[-1] + 1] if len(kept) else 0
            data, source = np.frombuffer(data, np.uint8)[kept].tobytes(), np.append(source[kept], end)
        if not data and (self.single_spaces or not text):
            return b"", np.zeros(1, np.int32)
        if self.leading_space:
            data, source = b" " + data, np.concatenate([source[:1] * self.single_spaces, source])
        if self.mark_spaces:
            width = np.where(np.frombuffer(data, np.uint8) == 32, len(SPACE.encode()), 1)
            data, source = data.replace(b" ", SPACE.encode()), np.repeat(source, np.append(width, 1))
        return data, source
