"""Documents as sets of word n-grams: hashing, keys of whole sets, and rows that bring sets together in a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import arrays as ar
from tidemark.llm.tables import sized


def ngram_sets(batch: pa.RecordBatch, size: int) -> list[np.ndarray]:
    """The distinct ``size``-word n-grams of each text, as sorted 64-bit hashes."""
    data, offsets = ar.text_bytes(batch["text"])
    data = ar.LOWER[data]
    w = ar.words(data, offsets, ar.NOT_SPACE)
    hashes, edges = ar.shingles(ar.span_hashes(data, w.start, w.end), w.doc, batch.num_rows, size)
    return [np.unique(hashes[a:b]) for a, b in zip(edges, edges[1:])]


def set_key(tokens: np.ndarray) -> int:
    """A hash of a whole set."""
    return int(ar.mix(ar.mix(tokens ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(tokens))).view(np.int64)[0])


def texts_of(rows: DataFrame, wanted: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``wanted`` and the text of the document that it names by doc_id and text_key."""
    picked = sized(wanted.withColumnsRenamed({"doc_id": "at_id", "text_key": "at_key"}))
    return rows.join(picked, rows.doc_id.eqNullSafe(F.col("at_id")) & (rows.text_key == F.col("at_key"))).select(*columns, "text")


def tokens_of(size: int):
    """Map batches of wanted documents to their sets, as bytes of 64-bit hashes."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in ar.slices(batches):
            sets = ngram_sets(batch, size)
            right = [i for i, k in enumerate(batch["set_key"].to_pylist()) if len(sets[i]) and set_key(sets[i]) == k]
            part = batch.take(pa.array(right, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [part["family"], part["set_key"], part["blocks"], part["copies"], pa.array([sets[i].tobytes() for i in right], pa.binary())],
                ["family", "set_key", "blocks", "copies", "tokens"])
    return run


def in_blocks(rows: DataFrame, place: str) -> DataFrame:
    """Rows of a place dealt into its ``blocks`` blocks: one row for each pair of blocks that holds its own.

    Adds block, group (place and pair of blocks) and apart (whether the pair is of different blocks).
    """
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(F.least(b, "block").alias("a"), F.greatest(b, "block").alias("b")))
    placed = rows.withColumn("block", own).withColumn("pair", F.explode(pairs))
    return placed.withColumns({"group": F.xxhash64(place, "pair"), "apart": F.expr("pair.a <> pair.b")})
