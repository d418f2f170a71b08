"""Words and documents of Arrow text columns as NumPy arrays, without a Python loop per word.

Text stays in its UTF-8 bytes.  A word is a longest run of bytes of one
class inside one document, so a class is a table of 256 flags.  Word hashes
are 64-bit and depend only on the word's bytes, so they agree between tasks
and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_HASH_BLOCK = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Everything but ASCII white space (space and bytes 9 to 13).
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, *range(9, 14)]] = False

#: Digits, lower-case ASCII letters and every byte of a non-ASCII character.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


class Words(NamedTuple):
    """Byte start, byte end and document number of each word, in text order."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray


def slices(batches, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Each batch cut into row ranges of at most ``most`` text bytes (or one longer document)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = text_bytes(batch[column])[1]  # the bytes are not held while the rows are worked on
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each document; nulls count as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """Runs of bytes of one class, cut at document edges."""
    n = len(data)
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    flags = np.zeros(n + 2, dtype=bool)
    flags[1:-1] = inside[data]
    own = flags[1:-1]
    start = np.flatnonzero(own & (~flags[:-2] | edge[:-1]))
    end = np.flatnonzero(own & (~flags[2:] | edge[1:])) + 1
    return Words(start, end, np.searchsorted(offsets, start, "right") - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, cache: dict = {}) -> tuple[np.ndarray, np.ndarray]:
    if len(cache.get("p", ())) < n:
        size = max(n, _HASH_BLOCK + 4096)
        up, down = (np.full(size, b, np.uint64) for b in (_BASE, _INVERSE))
        up[0] = down[0] = 1
        found = np.cumprod(up), np.cumprod(down)
        if size > 4 * _HASH_BLOCK:
            return found
        cache["p"], cache["q"] = found
    return cache["p"], cache["q"]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span; spans must be in order of their starts and ends."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(start, start[i] + _HASH_BLOCK)))
        base, size = start[i], int(end[j - 1] - start[i])
        up, down = _powers(size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data[base:base + size].astype(np.uint64) + np.uint64(1)) * up[:size], out=sums[1:])
        a, b = start[i:j] - base, end[i:j] - base
        out[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    return mix(out + (end - start).astype(np.uint64) * np.uint64(_BASE))


def group_edges(sorted_ids: np.ndarray, n: int) -> np.ndarray:
    """Offsets of groups 0 to n - 1 in an array of sorted group numbers."""
    return np.searchsorted(sorted_ids, np.arange(n + 1))


def shingles(hashes: np.ndarray, doc: np.ndarray, n_docs: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words and their document offsets.

    A document of fewer words, but not none, has its whole sequence as one shingle.
    """
    edges = group_edges(doc, n_docs)
    count = np.diff(edges)
    keep = np.ones(len(hashes), dtype=bool)
    for k in range(1, size):
        last = edges[1:][count > k] - k
        keep[last] = False
    total = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        part = np.zeros(len(hashes), np.uint64)
        part[:len(hashes) - k] = hashes[k:]
        if k:
            same = np.zeros(len(hashes), dtype=bool)
            same[:len(hashes) - k] = doc[k:] == doc[:len(hashes) - k]
            part[~same] = 0
        total = mix(total * np.uint64(_BASE) + part)
    return total[keep], group_edges(doc[keep], n_docs)
