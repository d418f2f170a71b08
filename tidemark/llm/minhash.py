"""Near copies by MinHash with tensored tables, each link confirmed on the full sets.

A table key of eight minhashes is rare between texts that differ much, but a
link at the threshold needs many tables to be seen surely.  Instead of eight new
minhashes for each table, a key joins one half from each of two collections of
``HALVES`` halves: HALVES * HALVES tables cost only 2 * HALVES halves of four
minhashes.  Two sets at similarity 0.8 have no key in common in one of about
19,000 cases; above it such cases soon become rarer still.

Keys are formed only of halves that several sets hold, since no other key can
repeat.  The holders of a key are tied to the smallest of them; sets tied
together, directly or not, form a family.  A family's full sets meet in one task,
or for a large one in a task for each pair of its blocks, which finds the links
that join them.  Equal sets count as one, so exact copies cost nothing more.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import arrays as ar
from tidemark.llm.components import components
from tidemark.llm.ngrams import in_blocks, ngram_sets, set_key, texts_of, tokens_of
from tidemark.llm.tables import stored

#: Halves in each of the two collections, and minhashes in a half.
HALVES, PER_HALF = 20, 4
#: N-grams of a family that one task may hold; larger families are joined block by block.
BLOCK_TOKENS = 1_000_000
_ODD = np.random.default_rng(20).integers(1, 2**63, 2 * HALVES * PER_HALF).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def halves(sets: list[np.ndarray]) -> np.ndarray:
    """The halves of each of some non-empty sets, as one row of 64-bit hashes; two sets share a half if its minhashes are equal."""
    flat, start = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    least = np.stack([np.minimum.reduceat((flat * odd) >> np.uint64(32), start) for odd in _ODD], axis=1)
    out = np.zeros((len(sets), 2 * HALVES), np.uint64) + np.arange(2 * HALVES, dtype=np.uint64)
    for k in range(PER_HALF):
        out = ar.mix(out * np.uint64(0x9E3779B97F4A7C15) + least[:, k::PER_HALF])
    return out


def _described(size: int):
    """Map batches of (doc_id, text_key, text) to set size, set key and halves of each document."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in ar.slices(batches):
            sets = ngram_sets(batch, size)
            full = [i for i, s in enumerate(sets) if len(s)]
            found: list = [None] * len(sets)
            if full:
                for i, row in zip(full, halves([sets[i] for i in full]).view(np.int64)):
                    found[i] = row
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "n_shingles", "set_key", "halves"])
    return run


def candidate_ties(sets: DataFrame) -> DataFrame:
    """Each set beside the smallest holder of a table key that it has: set_key and hub, no row for keys of one set.

    ``sets`` has set_key and halves, those of the first collection before those of the second.
    """
    each = sets.select("set_key", F.posexplode("halves").alias("place", "half"))
    repeated = each.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    first = F.col("place") < HALVES
    held = each.join(repeated, "half").groupBy("set_key").agg(
        F.collect_list(F.when(first, F.col("half"))).alias("a"), F.collect_list(F.when(~first, F.col("half"))).alias("b"))
    keys = held.select("set_key", F.explode("a").alias("a"), "b").select("set_key", F.explode(F.transform("b", lambda b: F.xxhash64("a", b))).alias("key"))
    hubs = keys.groupBy("key").agg(F.min("set_key").alias("hub"), F.count("*").alias("n")).where("n > 1").select("key", "hub")
    return keys.join(hubs, "key").where("set_key <> hub").select("set_key", "hub").distinct()


def joined_sets(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """For each set the number of a set that stands for all sets it reaches by links.

    From one set the search goes on through those it links with; a set that was
    reached is not compared again, so a group of near copies costs one pass.
    """
    sizes = np.array([len(s) for s in sets])
    code = np.unique(np.concatenate(sets), return_inverse=True)[1]
    own = np.split(code, np.cumsum(sizes)[:-1])
    root, mark = np.arange(len(sets)), np.zeros(int(code.max()) + 1, bool)
    left, flat = np.arange(len(sets)), code
    p, q = threshold.numerator, threshold.denominator
    while len(left) > 1:
        queue, top = [left[0]], left[0]
        left, flat = left[1:], flat[sizes[left[0]]:]
        while queue and len(left):
            i = queue.pop()
            mark[own[i]] = True
            size = sizes[left]
            both = np.add.reduceat(mark[flat].astype(np.int64), np.cumsum(size) - size)
            mark[own[i]] = False
            linked = q * both >= p * (size + sizes[i] - both)
            if linked.any():
                root[left[linked]] = top
                queue.extend(left[linked])
                flat, left = flat[np.repeat(~linked, size)], left[~linked]
    return root


def _confirm(threshold: Fraction):
    """Map full sets sorted by group to each set and the one that stands for those it reaches, for sets that reach others."""

    def found(keys: list, tokens: list) -> pa.RecordBatch:
        unique = dict(zip(keys, tokens))  # a repeated row brings its set again
        key = np.array(list(unique))
        root = joined_sets([np.frombuffer(t, np.uint64) for t in unique.values()], threshold)
        moved = root != np.arange(len(root))
        return pa.RecordBatch.from_arrays([pa.array(key[moved]), pa.array(key[root[moved]])], ["set_key", "root"])

    def run(batches) -> Iterator[pa.RecordBatch]:
        now, keys, tokens = None, [], []
        for batch in batches:
            for group, key, held in zip(*(batch[c].to_pylist() for c in ("group", "set_key", "tokens"))):
                if group != now:
                    if len(keys) > 1:
                        yield found(keys, tokens)
                    now, keys, tokens = group, [], []
                keys.append(key)
                tokens.append(held)
        if len(keys) > 1:
            yield found(keys, tokens)
    return run


def near_copies(docs: DataFrame, folder: str, threshold: Fraction = Fraction(4, 5), size: int = 4, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row for each document with the group of near copies it belongs to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A word is
    a run of anything but ASCII white space, A-Z in lower case; the set of a text
    holds its distinct ``size``-word n-grams, or its whole sequence if it is
    shorter.  Documents link when the Jaccard similarity of their sets is at least
    ``threshold``, which must be 0.8 or more for the miss rate above.  Null, empty
    and blank texts have an empty set and link with nothing.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable by
    links) and kept (whether that is the document itself).  Null ids are larger
    than any other; repeated rows and repeated ids give a row each.  An empty
    table gives none.  ``folder`` takes intermediate tables.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    schema = "doc_id long, text_key long, n_shingles long, set_key long, halves array<long>"
    marks = stored(rows.mapInArrow(_described(size), schema), f"{folder}/marks")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    sets = stored(marks.where("set_key is not null").groupBy("set_key").agg(
        F.min(row).alias("row"), F.count("*").alias("copies"), F.first("n_shingles").alias("n"), F.first("halves").alias("halves")), f"{folder}/sets")
    ties = stored(candidate_ties(sets), f"{folder}/ties")
    families = stored(components(ties, f"{folder}/families"), f"{folder}/family").withColumnsRenamed({"node": "set_key", "component": "family"})
    members = sets.select("set_key", "copies", "n", "row.doc_id", "row.text_key").join(families, "set_key")
    blocks = members.groupBy("family").agg(F.ceil(F.sum("n") / block_tokens).alias("blocks"))
    wanted = stored(members.join(blocks, "family").drop("n"), f"{folder}/wanted")
    tokens = (texts_of(rows, wanted, "family", "set_key", "blocks", "copies")
              .mapInArrow(tokens_of(size), "family long, set_key long, blocks long, copies long, tokens binary"))
    links = stored(in_blocks(tokens, "family").repartition("group").sortWithinPartitions("group").select("group", "set_key", "tokens")
                   .mapInArrow(_confirm(threshold), "set_key long, root long"), f"{folder}/links")

    joined = components(links, f"{folder}/components").withColumnsRenamed({"node": "set_key", "component": "class"})
    classes = sets.select("set_key", "row.doc_id").join(joined, "set_key", "left").withColumn("class", F.coalesce("class", "set_key"))
    least = classes.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    classes = stored(classes.join(least, "class").select("set_key", "component_id"), f"{folder}/classes")
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (marks.join(classes, "set_key", "left").select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
