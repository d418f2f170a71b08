"""Documents drawn by how much their word n-grams resemble a target text collection.

Each feature, a run of one to three words, falls in one of ``buckets`` hashed
buckets.  A bucket's gain is the log ratio of its share in the target to its
share in the documents; a document's weight is the sum of gains over its
features.  Adding Gumbel noise to the weights and taking the highest draws
without replacement in proportion to exp(weight).

Counting and weighing handle a batch of texts at once: the texts are joined with
separators, one pattern finds all words, and n-grams that would span two texts
are masked by the texts' offsets.  CRC-32 is linear, so an n-gram's hash comes
from its words' hashes without building its text.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import arrays as ar
from tidemark.llm.tables import stored

BUCKETS, LONGEST = 10_000, 3
#: Bytes that no word holds, so one of them separates texts.
WORD, SEPARATOR = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), b"\n"
_MOST_WORDS = 500_000
_TABLE_BYTES = 64
#: Scores in one rank bucket.  Noise spreads equal weights, so a bucket holds under a hundredth of them.
_RANK_SPAN = 16


def _after_bytes(n: int) -> np.ndarray:
    """What CRC-32 makes of each of the four bytes of a hash when ``n`` bytes follow: 4 tables of 256 values."""
    bit = np.array([zlib.crc32(bytes(n), 1 << k) ^ zlib.crc32(bytes(n), 0) for k in range(32)], np.uint32)
    value = np.arange(256, dtype=np.uint32)
    out = np.zeros((4, 256), np.uint32)
    for k in range(32):
        out[k // 8] ^= np.where(value >> np.uint32(k % 8) & np.uint32(1), bit[k], np.uint32(0))
    return out


class NgramHashes:
    """CRC-32 of n-grams from the hashes of their words."""

    def __init__(self):
        self.tables = np.stack([_after_bytes(n) for n in range(_TABLE_BYTES + 1)])
        self.words: dict[bytes, tuple[int, int, int]] = {}

    def _longer(self, start: np.ndarray, word: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Hashes of texts with hash ``start`` that go on with a part of ``size`` bytes and hash ``word``."""
        at = np.minimum(size, _TABLE_BYTES)
        out = word.copy()
        for k in range(4):
            out ^= self.tables[at, k, start >> np.uint32(8 * k) & np.uint32(255)]
        for i in np.flatnonzero(size > _TABLE_BYTES):
            table = _after_bytes(int(size[i]))
            out[i] = word[i] ^ np.bitwise_xor.reduce(table[np.arange(4), [int(start[i]) >> 8 * k & 255 for k in range(4)]])
        return out

    def _word(self, word: bytes) -> tuple[int, int, int]:
        found = self.words.get(word)
        if found is None:
            if len(self.words) >= _MOST_WORDS:
                self.words.clear()
            found = self.words[word] = (zlib.crc32(word), zlib.crc32(b" " + word), len(word) + 1)
        return found

    def of(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash and text number of every feature of some texts, and each text's number of words."""
        data, offsets = ar.text_bytes(column)
        data = ar.LOWER[data]
        joined = SEPARATOR.join(data[a:b].tobytes() for a, b in zip(offsets, offsets[1:]))
        spans = [(m.start(), m.group()) for m in WORD.finditer(joined)]
        begin = offsets[:-1] + np.arange(len(column))  # a separator stands before every text but the first
        doc = np.searchsorted(begin, np.array([s for s, _ in spans], np.int64), "right") - 1
        parts = np.array([self._word(w) for _, w in spans], np.int64).reshape(-1, 3)
        one, later, size = parts[:, 0].astype(np.uint32), parts[:, 1].astype(np.uint32), parts[:, 2]
        hashes, docs, now = [one], [doc], one
        for n in range(1, LONGEST):
            now = self._longer(now[:-1], later[n:], size[n:]) if len(now) > 1 else now[:0]
            inside = doc[n:] == doc[:len(doc) - n] if len(doc) > n else np.zeros(0, bool)
            hashes.append(now[inside])
            docs.append(doc[:len(inside)][inside])
        return np.concatenate(hashes), np.concatenate(docs), np.bincount(doc, minlength=len(column))


def _counts(buckets: int):
    def run(batches) -> Iterator[pa.RecordBatch]:
        hashed, total = NgramHashes(), np.zeros(buckets, np.int64)
        for batch in ar.slices(batches):
            total += np.bincount(hashed.of(batch["text"])[0] % buckets, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])
    return run


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Features of all texts by bucket; each task counts its own texts first."""
    found = texts.select("text").mapInArrow(_counts(buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in found.collect():
        out[row.bucket] = row.n
    return out


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the documents."""
    more, less = int(documents.sum()) + len(documents), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * more / ((s + 1) * less))) for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def _weigh(gain: np.ndarray):
    def run(batches) -> Iterator[pa.RecordBatch]:
        hashed = NgramHashes()
        for batch in ar.slices(batches):
            hashes, doc, words = hashed.of(batch["text"])
            order = np.argsort(doc, kind="stable")
            sums = np.append(0, np.cumsum(gain[hashes[order] % len(gain)]))
            edges = ar.group_edges(doc[order], batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(words), pa.array(np.diff(edges)), pa.array(np.diff(sums[edges]))],
                                             ["doc_id", "n_words", "n_features", "weight"])
    return run


def draw(docs: DataFrame, target: DataFrame, folder: str, share: float = 0.05, least_words: int = 20, seed: int = 42, buckets: int = BUCKETS) -> DataFrame:
    """Every document with its weight, its score and, if it was drawn, its place in the draw.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other columns
    are ignored.  Words are runs of digits, ASCII letters (A-Z in lower case) and
    non-ASCII characters.  Null and empty texts have no features and weight 0.
    Of the documents with at least ``least_words`` words, that ``share`` with the
    highest scores is drawn, ties to the smaller doc_id; null ids come last.
    Repeated rows are weighed and drawn as rows of their own.  ``seed`` fixes the
    noise of each doc_id, so a rerun draws the same documents.

    Returns doc_id, n_words, n_features, weight, score and rank (null if not
    drawn).  An empty table gives no rows; an empty target leaves each document's
    weight to its own frequencies.  ``folder`` takes an intermediate table.
    """
    gain = gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    weighed = rows.mapInArrow(_weigh(gain), "doc_id long, n_words long, n_features long, weight long")
    uniform = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((uniform + 0.5) / 4294967296.0)))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), f"{folder}/scored")

    able = F.col("n_words") >= least_words
    drawn = round(share * 1_000_000) * scored.where(able).count() // 1_000_000
    span = F.floor(F.col("score") / _RANK_SPAN)
    spans = scored.where(able).groupBy(span.alias("span")).agg(F.count("*").alias("n"))
    above = F.coalesce(F.sum("n").over(Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    spans = spans.select("span", above.alias("above")).where(F.col("above") < drawn)  # a table of score ranges, not of documents
    place = F.row_number().over(Window.partitionBy("span").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last()))
    top = scored.where(able).withColumn("span", span).join(spans, "span").withColumn("rank", (F.col("above") + place).cast("long"))
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    ranked = top.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
    none = F.lit(None).cast("long").alias("rank")
    rest = scored.withColumn("span", span).join(spans.select("span"), "span", "left_anti").select(*columns, none)
    few = scored.where(~able).withColumn("span", span).join(spans.select("span"), "span").select(*columns, none)
    return ranked.unionByName(rest).unionByName(few)
