"""Encode texts piece by piece through a growing table of units seen before.

Texts repeat their words, so each distinct unit is encoded once per worker and
looked up by hash afterwards.  The caller says where a text may be cut without
changing the ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from tidemark.llm import arrays as ar

#: Units that a worker remembers (up to 100 bytes each); beyond, it starts again with those of the batch at hand.
MOST_UNITS = 2_000_000
#: It also starts again when they have more ids than this on average of a full table, as texts without spaces are long units.
IDS_A_UNIT = 8


def before_spaces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of units: every document, and every space after a character that is surely no white space.

    White space has ASCII codes up to 32 or starts with byte C2 or E1 to E3.
    """
    starts = np.zeros(len(data) + 1, dtype=bool)
    starts[offsets] = True
    if len(data) > 2:
        one = (data[1:-1] > 0x20) & (data[1:-1] < 0x7F)
        two = (data[1:-1] >= 0x80) & (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
        starts[2:-1] |= (data[2:] == 0x20) & (one | two)
    return np.flatnonzero(starts[:-1])


_LETTER, _MARK, _APOSTROPHE, _LINE, _OTHER = 1, 2, 4, 8, 16
_VISIBLE = _LETTER | _MARK | _APOSTROPHE


def between_words(never: str = "") -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A finer cut than ``before_spaces``: also where letters or digits meet punctuation, and around single line ends.

    It suits tokenizers that never join these, except for an apostrophe with the
    letters after it.  Beside the characters in ``never`` only spaces cut.
    """
    kinds = np.zeros(256, np.uint8)
    kinds[0x21:0x7F] = _MARK
    kinds[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER
    kinds[ord("'")], kinds[ord("\n")] = _APOSTROPHE, _LINE
    kinds[[b for b in never.encode() if kinds[b] != _LETTER]] = 0
    kinds[0x21:0x7F][kinds[0x21:0x7F] == 0] = _OTHER
    behind = np.zeros(_OTHER + 1, np.uint8)  # by kind, the kinds after which a unit may start with it
    behind[[_LETTER, _MARK, _APOSTROPHE, _LINE]] = _MARK, _LETTER, _LETTER, _VISIBLE
    behind = behind[kinds]
    behind[ord(" ")] = _VISIBLE | _OTHER
    tables = kinds.tobytes(), behind.tobytes()
    letters = np.zeros(256, dtype=bool)
    letters[[*range(0xC3, 0xCA), 0xD0, 0xD1]] = True  # first bytes of two-byte characters that are all letters, but for the signs of times and division

    def cut(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        raw = bytearray(data)
        kind, after = (np.frombuffer(raw.translate(t), np.uint8) for t in tables)
        at = np.flatnonzero((data >= 0xC3) & (data <= 0xDF))
        kind[at + 1] = _OTHER
        at = at[letters[data[at]] & ((data[at] != 0xC3) | ((data[at + 1] != 0x97) & (data[at + 1] != 0xB7)))]
        kind[at] = kind[at + 1] = _LETTER
        after[at] = _MARK
        starts = np.zeros(len(data) + 1, dtype=bool)
        starts[1:-1] = (kind[:-1] & after[1:]) != 0
        line = np.flatnonzero(kind[1:-1] == _LINE) + 1
        single = (kind[line - 1] & _VISIBLE != 0) & (kind[line + 1] & _VISIBLE != 0)
        starts[line[single] + 1] = True
        starts[offsets] = True
        return np.flatnonzero(starts[:-1])
    return cut


_FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
_LONG = 64
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def unit_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each unit, never 0; it takes eight bytes at a time, as most units are short."""
    eight = np.ndarray(len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,))  # the bytes from each place on
    size = end - start
    out = ar.mix((eight[start] & _FIRST_BYTES.take(size, mode="clip")) + size.astype(np.uint64) * _SPREAD)
    more = np.flatnonzero((size > 8) & (size <= _LONG))
    for k in range(8, _LONG, 8):
        out[more] = ar.mix(out[more] * _SPREAD + (eight[start[more] + k] & _FIRST_BYTES.take(size[more] - k, mode="clip")))
        more = more[size[more] > k + 8]
    long = np.flatnonzero(size > _LONG)
    out[long] = ar.span_hashes(data, start[long], end[long])
    return np.maximum(out, np.uint64(1))


def gather(flat: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs flat[start : start + size], one after the other."""
    ends = np.cumsum(size)
    return flat[np.repeat(start - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]


#: Ids of some units in one array, and where each unit's start and how many they are.
Ids = tuple[np.ndarray, np.ndarray, np.ndarray]


def flattened(ids: list) -> Ids:
    """Ids of some units, given as one sequence for each."""
    size = np.array([len(x) for x in ids], np.int64)
    return np.fromiter(chain.from_iterable(ids), np.int32, int(size.sum())), np.cumsum(size) - size, size


class UnitTable:
    """Ids of units by the hash of their bytes: a hash table in arrays, where a taken place passes a unit on to the next one."""

    def __init__(self, encode: Callable[[list[str]], Ids], most: int = MOST_UNITS, cut=before_spaces):
        self.encode, self.most, self.cut = encode, most, cut
        self._clear()

    def _clear(self) -> None:
        self.count, self.flat = 0, np.zeros(0, np.int32)
        self._make(1 << 16)

    def _make(self, places: int) -> None:
        self.hashes, self.start, self.size = np.zeros(places, np.uint64), np.zeros(places, np.int32), np.zeros(places, np.int32)

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash, or the free one where its search ends."""
        place = (hashes & np.uint64(len(self.hashes) - 1)).astype(np.int64)
        found = self.hashes[place]
        left = np.flatnonzero((found != hashes) & (found != 0))
        while len(left):
            place[left] = (place[left] + 1) & (len(self.hashes) - 1)
            found = self.hashes[place[left]]
            left = left[(found != hashes[left]) & (found != 0)]
        return place

    def _put(self, hashes: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
        left = np.arange(len(hashes))
        while len(left):
            place = self._places(hashes[left])
            self.hashes[place] = hashes[left]  # of several units that end at one free place, one gets it
            own = self.hashes[place] == hashes[left]
            self.start[place[own]], self.size[place[own]] = start[left[own]], size[left[own]]
            left = left[~own]

    def add(self, hashes: np.ndarray, flat: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
        """New units, with where each one's ids start in ``flat``."""
        start = start + len(self.flat)
        self.flat = np.concatenate([self.flat, flat.astype(np.int32)])
        self.count += len(hashes)
        if 2 * self.count > len(self.hashes):  # half of the places stay free, so searches are short
            taken = self.hashes != 0
            old = self.hashes[taken], self.start[taken], self.size[taken]
            self._make(1 << (2 * self.count).bit_length())
            self._put(*old)
        self._put(hashes, start, size)

    def ids(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a batch of texts, and how many each text has."""
        data, offsets = ar.text_bytes(column)
        start = self.cut(data, offsets)
        if not len(start):
            return np.zeros(0, np.int32), np.zeros(len(column), np.int64)
        end = np.append(start[1:], len(data))
        hashes = unit_hashes(data, start, end)
        if self.count > self.most or len(self.flat) > IDS_A_UNIT * self.most:
            self._clear()
        at = self._places(hashes)
        missing = np.flatnonzero(self.hashes[at] != hashes)
        if len(missing):
            new, first = np.unique(hashes[missing], return_index=True)
            raw, own = data.tobytes(), missing[first]
            self.add(new, *self.encode([raw[a:b].decode() for a, b in zip(start[own].tolist(), end[own].tolist())]))
            at = self._places(hashes)
        sizes = self.size[at]
        total = np.concatenate([[0], np.cumsum(sizes)])
        edges = np.searchsorted(start, offsets)
        return gather(self.flat, self.start[at], sizes), np.diff(total[edges])


def encoded(batches, table: UnitTable) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Batches of documents with the ids of each text."""
    for batch in ar.slices(batches, most=4 << 20):  # larger slices repeat more units
        flat, sizes = table.ids(batch["text"])
        yield batch, np.split(flat, np.cumsum(sizes)[:-1])
