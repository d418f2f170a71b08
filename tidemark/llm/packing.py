"""Token ids of documents in word-aligned binary files.

Ids are packed with Simple-8b coding: the top four bits of a 64-bit word select
how many ids it holds and their width, from sixty ids of one bit to one of
sixty.  Selector 0 escapes: the next word is one id of over 60 bits.  Ids form
blocks of 256 that start at a word of their own, and the offsets of the blocks
allow any of them to be decoded alone.  Packing and unpacking work on all blocks
at once in NumPy.

A file is a Parquet table of chunks, so Spark's commit protocol keeps only files
of finished tasks, in any store that Spark can write to.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import sized
from tidemark.llm.units import Ids, UnitTable, before_spaces, between_words, encoded, flattened

BLOCK = 256
CHUNK_IDS = 1 << 20
#: Ids in a word and bits of each, by selector; selector 0 is the escape.
COUNTS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


_SMALL = np.searchsorted(1 << WIDTHS[1:], np.arange(1 << 17), "right").astype(np.uint8) + np.uint8(1)


def _narrowest(ids: np.ndarray) -> np.ndarray:
    """The selector of the smallest width that holds each id; one past the last for an id that needs the escape."""
    if len(ids) and ids.max() < len(_SMALL):
        return _SMALL[ids]
    return np.searchsorted(np.uint64(1) << WIDTHS[1:].astype(np.uint64), ids, "right").astype(np.uint8) + np.uint8(1)


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of some ids, and the word at which each block of ``BLOCK`` ids starts."""
    n = len(ids)
    room = np.resize(np.minimum(np.arange(BLOCK, 0, -1), 255).astype(np.uint8), n)  # ids up to the end of the block
    last = min(n, 255)
    room[n - last:] = np.minimum(room[n - last:], np.arange(last, 0, -1))
    narrow = _narrowest(ids)
    chosen = np.where(narrow < len(COUNTS), np.int8(len(COUNTS) - 1), np.int8(0))
    widest, size = narrow.copy(), 1
    for k in range(len(COUNTS) - 2, 0, -1):  # ever more ids a word, as long as some fit
        while size < COUNTS[k]:
            np.maximum(widest[:max(0, n - size)], narrow[size:], out=widest[:max(0, n - size)])
            size += 1
        fits = (room >= size) & (widest <= k)
        if not fits.any():
            break
        chosen -= fits.view(np.int8)  # what fits here also fitted the selectors above
    count = np.maximum(COUNTS, 1)
    at, starts = np.arange(0, n, BLOCK), np.zeros(n, dtype=bool)
    while len(at):
        starts[at] = True
        step = count[chosen[at]]
        at = (at + step)[room[at] > step]
    starts = np.flatnonzero(starts)
    kind = chosen[starts]
    place = np.arange(len(starts)) + np.cumsum(kind == 0) - (kind == 0)
    words = np.zeros(len(starts) + int((kind == 0).sum()), np.uint64)
    ids = ids.astype(np.uint64)
    for k in np.unique(kind):
        own = np.flatnonzero(kind == k)
        at, to = starts[own], place[own]
        if k == 0:
            words[to + 1] = ids[at]
            continue
        word = np.full(len(own), int(k) << 60, np.uint64)
        for i in range(COUNTS[k]):
            word |= ids.take(at + i) << np.uint64(i * WIDTHS[k])
        words[to] = word
    return words, place[np.searchsorted(starts, np.arange(0, n, BLOCK))].astype(np.int32)


def unpack(words: np.ndarray) -> np.ndarray:
    """All ids of some whole blocks of words."""
    kind = (words >> np.uint64(60)).astype(np.int64)
    raw = np.concatenate([[False], kind[:-1] == 0]) if len(kind) else np.zeros(0, dtype=bool)  # an escaped id has high bits, so it is no escape itself
    count = np.where(raw, 1, COUNTS[np.minimum(kind, len(COUNTS) - 1)])
    to = np.cumsum(count) - count
    out = np.zeros(int(count.sum()), np.uint64)
    out[to[raw]] = words[raw]
    for k in np.unique(kind[~raw]):
        own = np.flatnonzero((kind == k) & ~raw)
        at, word = to[own], words[own]
        for i in range(COUNTS[k]):
            out[at + i] = (word >> np.uint64(i * WIDTHS[k])) & np.uint64((1 << int(WIDTHS[k])) - 1)
    return out


def unpack_range(words: np.ndarray, offsets: np.ndarray, start: int, end: int) -> np.ndarray:
    """Ids start to end - 1, decoding only the blocks that hold them."""
    if start >= end:
        return np.zeros(0, np.uint64)
    a, b = start // BLOCK, (end - 1) // BLOCK + 1
    part = words[offsets[a]:offsets[b] if b < len(offsets) else len(words)]
    return unpack(part)[start - a * BLOCK:end - a * BLOCK]


def _usual(rules: dict) -> bool:
    """Whether a tokenizer, by its file, splits texts by the usual byte-level pattern."""
    split = rules.get("pre_tokenizer") or {}
    return not rules.get("normalizer") and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")


_WORD = re.compile(" ?[A-Za-z]+").fullmatch
#: Units in one text: short texts stay in the processor's cache.
_TOGETHER = 200


def _encoder(tokenizer):
    """Encode units through few texts of many units.

    Units that start with a space and end with a plain character may follow each
    other in one text: its ids are theirs, and the bytes that the ids stand for
    tell where each unit ends.  The usual byte-level pattern never splits a word of
    ASCII letters, so words need no more than a split at white space, which is faster.
    """
    spelled = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        spelled[i] = len(token)  # byte-level vocabularies have one character for each byte
    rules = json.loads(tokenizer.to_str())
    of_words = type(tokenizer).from_str(json.dumps(rules | {"pre_tokenizer": {"type": "WhitespaceSplit"}})) if _usual(rules) else None

    def together(units: list[str], library, text: Callable[[list[str]], str]) -> Ids:
        texts = [text(units[a:a + _TOGETHER]) for a in range(0, len(units), _TOGETHER)]
        ids = flattened([library.encode_batch_fast([t], add_special_tokens=False)[0].ids for t in texts])[0]
        ends = np.searchsorted(np.cumsum(spelled[ids]), np.cumsum([len(u) if u.isascii() else len(u.encode()) for u in units])) + 1
        size = np.diff(ends, prepend=0)
        return ids, ends - size, size

    def encode(units: list[str]) -> Ids:
        kind = np.array([0 if of_words and _WORD(u) else 1 if u[0] == " " and ("!" <= u[-1] <= "~" or "\xc0" <= u[-1] <= "\u07ff") else 2 for u in units])
        parts, start, size, before = [], np.zeros(len(units), np.int64), np.zeros(len(units), np.int64), 0
        for k in np.unique(kind):
            own = np.flatnonzero(kind == k)
            some = [units[i] for i in own.tolist()]
            if k == 0:  # a space that belongs to a word is spelled \u0120
                ids, starts, sizes = together(some, of_words, lambda words: (" " + " ".join(words)).replace("  ", " \u0120"))
            elif k == 1:
                ids, starts, sizes = together(some, tokenizer, "".join)
            else:
                ids, starts, sizes = flattened([x.ids for x in tokenizer.encode_batch_fast(some, add_special_tokens=False)])
            start[own], size[own] = before + starts, sizes
            parts.append(ids)
            before += len(ids)
        return np.concatenate(parts), start, size
    return encode


def _cut(rules: dict) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Where texts may be cut for a tokenizer, by its file: the usual byte-level pattern allows more cuts than other ones."""
    return between_words(never="".join(t["content"] for t in rules.get("added_tokens", []))) if _usual(rules) else before_spaces


def _library(shared) -> UnitTable:
    """The worker's unit table over a tokenizer of the tokenizers library.

    It is kept in the broadcast value, which all tasks of a worker share; this
    module's own variables are new in each task, as the package is shipped by value.
    """
    own = shared.value
    if "table" not in own:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        own["table"] = UnitTable(_encoder(Tokenizer.from_str(own["rules"])), cut=_cut(json.loads(own["rules"])))
    return own["table"]


_FILE = "part int, chunk int, doc_ids array<long>, n_tokens array<long>, offsets binary, words binary"


def _pack_documents(shared, end_id: int):
    """Map batches of documents in order to chunks of packed ids."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        part, chunk = TaskContext.get().partitionId(), 0
        docs: list = []
        ids: list[np.ndarray] = []

        def write():
            words, offsets = pack(np.concatenate(ids))
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([chunk], pa.int32()), pa.array([docs], pa.list_(pa.int64())), pa.array([[len(x) for x in ids]], pa.list_(pa.int64())),
                pa.array([offsets.tobytes()], pa.binary()), pa.array([words.tobytes()], pa.binary())], ["part", "chunk", "doc_ids", "n_tokens", "offsets", "words"])

        size = 0
        for batch, found in encoded(batches, _library(shared)):
            for doc, own in zip(batch["doc_id"].to_pylist(), found):
                docs.append(doc)
                ids.append(np.append(own, np.int32(end_id)))
                size += len(own) + 1
                if size >= CHUNK_IDS:
                    yield write()
                    docs, ids, size, chunk = [], [], 0, chunk + 1
        if docs:
            yield write()
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every text and write the ids in ascending doc_id order (null first, ties by text).

    ``docs`` needs ``doc_id`` and ``text``; null texts count as empty.  ``end_id``
    follows each document.  The tokenizer must be byte-level BPE whose split
    pattern starts a new part at a space after a character that is no white
    space.  Its file is read on the driver and sent to the workers.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"rules": f.read()})
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows.mapInArrow(_pack_documents(shared, end_id), _FILE).write.mode("errorifexists").option("compression", "none").parquet(path)


def _read_documents(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack(np.frombuffer(row["words"], np.uint64)).astype("<u4")
            sizes = np.array(row["n_tokens"], np.int64)
            ends = np.cumsum(sizes)
            crc = [zlib.crc32(ids[b - n:b].tobytes()) for n, b in zip(sizes, ends)]
            yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + ends - sizes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(crc, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(spark, path: str) -> DataFrame:
    """One row for each document of the files: where its ids start among all ids, how many they are, and their CRC-32."""
    chunks = spark.read.schema(_FILE).parquet(path)
    sizes = chunks.select("part", "chunk", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))  # a row for each writing task
    before_part = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    in_part = sizes.select("part", "chunk", (F.sum("n").over(Window.partitionBy("part").orderBy("chunk")) - F.col("n")).alias("chunk_start"))
    before = in_part.join(before_part, "part").select("part", "chunk", (F.col("part_start") + F.col("chunk_start")).alias("before"))
    return chunks.join(sized(before), ["part", "chunk"]).select("doc_ids", "n_tokens", "words", "before").mapInArrow(_read_documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
