"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton accepts every run of consecutive words of every item.  Reading a
document word by word, its state tells the longest run that ends there and is
part of an item; where that run covers a window of the items, the words are hit.
Pairs of words that no item has cut a document into stretches first, in NumPy:
no window crosses such a cut, so only stretches of a window's length are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import arrays as ar
from tidemark.llm.tables import sized, stored

#: Words of test items in one automaton (about 300 bytes of memory each); more items are taken block by block.
BLOCK_WORDS = 200_000


class SuffixAutomaton:
    """All runs of consecutive words of some items, and the windows among them.

    A window is ``window`` consecutive words of an item; an item of fewer words
    is one window.
    """

    def __init__(self, items: list[list[int]], window: int):
        self.window, self.next, self.link, self.length = window, [{}], [-1], [0]
        for words in items:
            last = 0
            for w in words:
                last = self._extend(last, w)
        #: Items of the window that a state's runs end with, by state.
        self.full: dict[int, set[int]] = {}
        #: Short items that a state's runs end with: (length, item), by state.
        self.short: dict[int, list[tuple[int, int]]] = {}
        for i, words in enumerate(items):
            state = 0
            for k, w in enumerate(words, 1):
                state = self.next[state][w]
                if k >= window:
                    self.full.setdefault(self._suffix(state, window), set()).add(i)
            if 0 < len(words) < window:
                self.short.setdefault(self._suffix(state, len(words)), []).append((len(words), i))

    def _suffix(self, state: int, n: int) -> int:
        """The state of the last ``n`` words of a state's longest run."""
        while self.length[self.link[state]] >= n:
            state = self.link[state]
        return state

    def _new(self, length: int, follow: dict[int, int], link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, p: int, w: int) -> int:
        """The state of p's longest run and ``w``, made from a longer one if need be."""
        q = self.next[p][w]
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._new(self.length[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = copy
        while p >= 0 and self.next[p].get(w) == q:
            self.next[p][w] = copy
            p = self.link[p]
        return copy

    def _extend(self, last: int, w: int) -> int:
        if w in self.next[last]:
            return self._split(last, w)
        state, p = self._new(self.length[last] + 1, {}, 0), last
        while p >= 0 and w not in self.next[p]:
            self.next[p][w] = state
            p = self.link[p]
        if p >= 0:
            self.link[state] = self._split(p, w)
        return state

    def occurrences(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """Start, end and item of every occurrence of a window."""
        state = run = 0
        for end, w in enumerate(words, 1):
            while state and w not in self.next[state]:
                state = self.link[state]
                run = self.length[state]
            if w not in self.next[state]:
                continue
            state, run = self.next[state][w], run + 1
            if run >= self.window:
                for item in self.full[self._suffix(state, self.window)]:
                    yield end - self.window, end, item
            if self.short:
                at = state
                while at > 0:
                    for n, item in self.short.get(at, ()):
                        if run >= n:
                            yield end - n, end, item
                    at = self.link[at]


class Benchmark:
    """The automaton of a block of items, with word hashes in place of words."""

    def __init__(self, ids: list, texts: list[str], window: int):
        batch = pa.array(texts, pa.large_string())
        data, offsets = ar.text_bytes(batch)
        data = ar.LOWER[data]
        w = ar.words(data, offsets, ar.ALNUM)
        self.known, codes = np.unique(ar.span_hashes(data, w.start, w.end), return_inverse=True)
        edges = ar.group_edges(w.doc, len(ids))
        items = [codes[a:b].tolist() for a, b in zip(edges, edges[1:])]
        self.ids, self.automaton = ids, SuffixAutomaton(items, window)
        self.pairs = np.unique(np.array([a * len(self.known) + b for x in items for a, b in zip(x, x[1:])], np.int64))
        self.shortest = min([window, *(len(x) for x in items if x)])

    def scan(self, column: pa.Array) -> tuple[np.ndarray, ar.Words, dict[int, list[tuple[int, int, int]]]]:
        """Number of words of each document, all words, and occurrences of windows by document (word positions in the batch)."""
        data, offsets = ar.text_bytes(column)
        data = ar.LOWER[data]
        w = ar.words(data, offsets, ar.ALNUM)
        n_words = np.diff(ar.group_edges(w.doc, len(column)))
        found: dict[int, list[tuple[int, int, int]]] = {}
        if not len(w.start) or not len(self.known):
            return n_words, w, found
        hashes = ar.span_hashes(data, w.start, w.end)
        code = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        code[self.known[code] != hashes] = -1
        pair = code[:-1] * len(self.known) + code[1:]
        joined = (code[:-1] >= 0) & (code[1:] >= 0) & (w.doc[:-1] == w.doc[1:])
        at = np.flatnonzero(joined)
        if len(self.pairs) and len(at):
            joined[at] = self.pairs[np.minimum(np.searchsorted(self.pairs, pair[at]), len(self.pairs) - 1)] == pair[at]
        cuts = np.concatenate([[0], np.flatnonzero(~joined) + 1, [len(code)]])
        for k in np.flatnonzero((np.diff(cuts) >= self.shortest) & (code[cuts[:-1]] >= 0)):
            a, b = int(cuts[k]), int(cuts[k + 1])
            for start, end, item in self.automaton.occurrences(code[a:b].tolist()):
                found.setdefault(int(w.doc[a]), []).append((a + start, a + end, item))
        return n_words, w, found


def merged(spans) -> list[tuple[int, int]]:
    """Sorted spans without overlaps; spans that touch become one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _blocks(items: DataFrame, window: int, block_words: int) -> Iterator[Benchmark]:
    """Automata over blocks of items; the items stream through the driver one block at a time."""
    ids, texts, size = [], [], 0
    for row in items.where("text is not null").select(F.col("item_id").cast("string").alias("i"), "text").toLocalIterator():
        ids.append(row.i)
        texts.append(row.text)
        size += len(row.text) // 4
        if size >= block_words:
            yield Benchmark(ids, texts, window)
            ids, texts, size = [], [], 0
    if ids:
        yield Benchmark(ids, texts, window)


_SPANS = "array<struct<start:long,end:long,from_byte:long,to_byte:long>>"
_FOUND = f"doc_id long, text_key long, n_words long, spans {_SPANS}, items array<string>"


def _scan(shared):
    """Map batches of (doc_id, text_key, text) to the hit spans and the items found."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        bench: Benchmark | None = shared.value if shared else None
        for batch in ar.slices(batches):
            data, offsets = ar.text_bytes(batch["text"])
            if bench is None:
                w = ar.words(ar.LOWER[data], offsets, ar.ALNUM)
                n_words, found = np.diff(ar.group_edges(w.doc, batch.num_rows)), {}
            else:
                n_words, w, found = bench.scan(batch["text"])
            first = np.cumsum(n_words) - n_words
            spans, items = [[] for _ in n_words], [[] for _ in n_words]
            for doc, hits in found.items():
                spans[doc] = [{"start": a - first[doc], "end": b - first[doc], "from_byte": w.start[a] - offsets[doc], "to_byte": w.end[b - 1] - offsets[doc]}
                              for a, b in merged((a, b) for a, b, _ in hits)]
                items[doc] = sorted({bench.ids[i] for _, _, i in hits})
            kind = pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "end", "from_byte", "to_byte")]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(n_words, pa.int64()), pa.array(spans, kind), pa.array(items, pa.list_(pa.string()))],
                                             ["doc_id", "text_key", "n_words", "spans", "items"])
    return run


def find_benchmark_words(docs: DataFrame, items: DataFrame, folder: str, window: int = 10, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row for each document with the words that lie in an occurrence of a window of a test item.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored.  Words are runs of ASCII letters (in
    lower case), digits and non-ASCII characters.  Null texts have no words, and
    items without words have no window.  Item ids may repeat.

    Returns doc_id, text_key (hash of the text), n_words, spans (word and UTF-8
    byte positions of hit stretches) and items (sorted ids of items found).
    """
    sc = docs.sparkSession.sparkContext
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    parts = [rows.mapInArrow(_scan(sc.broadcast(b)), _FOUND) for b in _blocks(items, window, block_words)]
    if len(parts) < 2:
        return parts[0] if parts else rows.mapInArrow(_scan(None), _FOUND)
    more = parts[1]
    for part in parts[2:]:
        more = more.unionByName(part)
    more = (more.where("size(items) > 0").distinct().groupBy("doc_id", "text_key")
            .agg(F.flatten(F.collect_list("spans")).alias("more_spans"), F.flatten(F.collect_list("items")).alias("more_items"))
            .withColumnsRenamed({"doc_id": "more_id", "text_key": "more_key"}))
    first = parts[0]
    both = first.join(more, first["doc_id"].eqNullSafe(F.col("more_id")) & (F.col("text_key") == F.col("more_key")), "left")
    spans = F.concat("spans", F.coalesce("more_spans", F.array().cast(_SPANS)))
    items_found = F.array_sort(F.array_union("items", F.coalesce("more_items", F.array().cast("array<string>"))))
    return both.select("doc_id", "text_key", "n_words", F.pandas_udf(_join_spans, _SPANS)(spans).alias("spans"), items_found.alias("items"))


def _join_spans(spans: pd.Series) -> pd.Series:
    """Spans found by several automata, joined where they overlap."""

    def one(found):
        words = merged((s["start"], s["end"]) for s in found)
        chars = merged((s["from_byte"], s["to_byte"]) for s in found)
        if len(words) != len(chars):  # neighbouring words touch, their bytes do not
            chars = [(min(s["from_byte"] for s in found if a <= s["start"] < b), max(s["to_byte"] for s in found if a < s["end"] <= b)) for a, b in words]
        return [{"start": a, "end": b, "from_byte": c, "to_byte": d} for (a, b), (c, d) in zip(words, chars)]
    return spans.map(one)


def _cut(text: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts without the given byte spans; each leaves one space."""

    def one(t, found):
        raw, out, at = t.encode(), [], 0
        for s in found:
            out.append(raw[at:s["from_byte"]])
            at = s["to_byte"]
        return b" ".join(x.strip(b" ") if i else x.rstrip(b" ") for i, x in enumerate([*out, raw[at:]])).decode()
    return pd.Series([one(t, s) for t, s in zip(text, spans)], dtype=object)


def without_benchmark_passages(docs: DataFrame, items: DataFrame, folder: str, window: int = 10, most_share: float = 0.5) -> DataFrame:
    """``docs`` with the passages of test items cut out; a document hit in more than ``most_share`` of its words goes.

    Documents without a hit are returned as they are.  ``n_chars`` follows the
    text where the table has that column.
    """
    found = find_benchmark_words(docs, items, folder, window).where("size(items) > 0")
    found = stored(found.select(F.col("doc_id").alias("_hit_id"), F.col("text_key").alias("_hit_key"), "n_words", F.col("spans").alias("_spans")).distinct(), f"{folder}/hits")
    covered = F.aggregate("_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    found = found.select("_hit_id", "_hit_key", "_spans", (covered > most_share * F.col("n_words")).alias("_drop"))
    out = docs.join(sized(found), docs["doc_id"].eqNullSafe(F.col("_hit_id")) & (F.xxhash64(docs["text"]) == F.col("_hit_key")), "left")
    out = out.where("_drop is null or not _drop")
    hit = F.col("_spans").isNotNull()
    text = F.when(hit, F.pandas_udf(_cut, "string")(F.when(hit, docs["text"]).otherwise(F.lit("")), F.coalesce("_spans", F.array().cast(_SPANS)))).otherwise(docs["text"])
    columns = [text.alias(c) if c == "text" else F.when(hit, F.length(text)).otherwise(docs[c]).cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else docs[c] for c in docs.columns]
    return out.select(*columns)
