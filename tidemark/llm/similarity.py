"""Similarity join of documents on their word n-grams, with a prefix tree of ordered n-gram sets.

Two documents link when the Jaccard similarity of their n-gram sets reaches a
threshold.  The join finds every such link in four steps:

1. One pass over the texts turns each document into its set, a key of the set
   and a few signatures.  Documents with equal sets share all that follows.
2. Signatures bring together the sets that can link.  N-grams are dealt by hash
   into more parts than two linked sets can differ in, so linked sets have a
   part in common, whole.  Unlike a common n-gram, a whole common part is rare
   between unrelated texts, so frequent passages and words make no hot groups.
   Nearly all signatures have one holder.  They are shuffled packed, in 6 bytes,
   and only sets with one held twice go on.  Packing keeps 44 bits or more of a
   signature; a chance match only costs time.
3. All holders of a signature meet at the smallest of them with a sketch: a byte
   for each of many parts.  Shared passages may give a common signature, but only
   sets that can link agree in most bytes.  Sets connected by such agreement form
   a family, which meets in one task, or, if it is large, in one task for each
   pair of its blocks.
4. In a family the sets are paths of a prefix tree whose order puts the most
   frequent n-grams first.  A depth-first walk keeps the overlap of the current
   path with every other set, so sets under one node share the work above it.
   A subtree is left as soon as the n-grams that remain cannot lift any overlap
   to what a link needs.

Hashes have 64 bits.  Nothing is sampled or capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import arrays as ar
from tidemark.llm.components import components
from tidemark.llm.ngrams import in_blocks, ngram_sets, set_key, texts_of, tokens_of
from tidemark.llm.tables import stored, without_rows

#: N-grams of a family that one task may hold; larger families are joined block by block.
BLOCK_TOKENS = 500_000
#: Signatures that a task gathers before it packs them (about 50 bytes of memory each).
CHUNK_SIGNATURES = 1_000_000
#: Sketches that meet in one task; a larger meeting is split into pairs of blocks.
MEETING_SETS = 4_000
_CHECK_EVERY = 8


class Signatures:
    """Signatures of n-gram sets: sets whose Jaccard similarity is at least ``threshold`` share one.

    Sizes are cut into ranges.  Within a range whose largest size is r, linked
    sets differ in at most d n-grams, so of d + 1 + s parts at least s + 1 are
    equal.  The s smallest parts of each set are left out, in an order that
    depends only on a part's content: the largest equal part stays on both sides.
    """

    def __init__(self, threshold: Fraction, widen: float = 1.3):
        self.t, self.ends = threshold, [1]
        self.widen = max(widen, 1 / float(threshold) + 0.01)

    def _grow(self) -> None:
        self.ends.append(int(self.ends[-1] * self.widen) + 1)

    def _range(self, n: int) -> int:
        while self.ends[-1] < n:
            self._grow()
        return int(np.searchsorted(self.ends, n))

    def _ranges(self, n: int) -> list[int]:
        at = self._range(n)
        if n < self.t * (self.ends[at] + 1):
            return [at]
        self._range(self.ends[at] + 1)  # a larger set of the next range can link with this one
        return [at, at + 1]

    def of(self, tokens: np.ndarray) -> np.ndarray:
        return np.concatenate([self._parts(tokens, at) for at in self._ranges(len(tokens))])

    def differ(self, at: int) -> int:
        """The most n-grams in which linked sets of a range differ."""
        while len(self.ends) <= at:
            self._grow()
        return int(2 * self.ends[at] * (1 - self.t) / (1 + self.t))

    def sketches(self, tokens: np.ndarray) -> list[tuple[int, bytes]]:
        """For each range of the set a byte for each of 3 * differ parts; linked sets disagree in at most ``differ`` of them."""
        out = []
        for at in self._ranges(len(tokens)):
            k = 3 * self.differ(at)
            if k:
                part = ((tokens >> np.uint64(9)) % np.uint64(k)).astype(np.int64)
                sums = np.bincount(part, (ar.mix(tokens) & np.uint64(0xFFFF)).astype(float), k)
                out.append((at, sums.astype(np.int64).astype(np.uint8).tobytes()))
        return out

    def _parts(self, tokens: np.ndarray, at: int) -> np.ndarray:
        differ = self.differ(at)
        if not differ:
            return np.zeros(0, np.uint64)  # only equal sets link
        spare = max(1, (differ + 1) // 4)
        k = differ + 1 + spare
        part = ((tokens >> np.uint64(17)) % np.uint64(k)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        size = np.bincount(part, minlength=k)
        full = np.flatnonzero(size)
        begin = (np.cumsum(size) - size)[full]
        sums = ar.mix(np.add.reduceat(ar.mix(tokens[order] + np.uint64(1)), begin) + np.uint64(at * 1_000_003) + full.astype(np.uint64))
        empty = k - len(full)
        if empty > spare:  # two such sets may have only empty parts in common
            return np.append(sums, ar.mix(np.array([at], np.uint64)))
        return sums[np.lexsort((sums, size[full]))[spare - empty:]]


def _buckets(chunk: int, keys: list[int], signatures: list[np.ndarray], bits: int) -> Iterator[pa.RecordBatch]:
    """A chunk's sets that have a signature in common with another, and one holder of each signature, packed by bucket."""
    owner = np.repeat(np.arange(len(keys), dtype=np.uint16), [len(s) for s in signatures])
    found = np.concatenate(signatures)
    order = np.argsort(found)
    found, owner, key = found[order], owner[order], np.array(keys, np.int64)
    new = np.append(True, found[1:] != found[:-1])[:len(found)]
    holder = owner[new][np.cumsum(new) - 1]
    yield _rows(shared=key[np.unique(np.append(owner[~new], holder[~new]))])
    found, owner = found[new], owner[new]
    bucket = (found >> np.uint64(64 - bits)).astype(np.int64)
    edges = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[:len(bucket)]), len(bucket))

    def packed(values: np.ndarray) -> pa.Array:
        offsets = (edges * values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])

    rest = (found >> np.uint64(32 - bits)).astype(np.uint32)
    yield _rows(bucket=bucket[edges[:-1]], chunk=np.full(len(edges) - 1, chunk), rests=packed(rest), places=packed(owner))


_DESCRIBED = {"doc_id": pa.int64(), "text_key": pa.int64(), "n_shingles": pa.int64(), "set_key": pa.int64(), "chunk": pa.int64(),
              "place": pa.int64(), "shared": pa.int64(), "bucket": pa.int64(), "rests": pa.binary(), "places": pa.binary()}

_SCHEMA = ", ".join(f"{c} {'binary' if t == pa.binary() else 'long'}" for c, t in _DESCRIBED.items())


def _rows(**columns) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[c], t) if c in columns else pa.nulls(n, t) for c, t in _DESCRIBED.items()], list(_DESCRIBED))


def _describe(threshold: Fraction, size: int, bits: int):
    """Map batches of (doc_id, text_key, text) to three kinds of rows.

    Documents: set size, set key and, for the first of a set in a chunk of
    the task's rows, its place there.  Sets that share a signature inside a chunk:
    their key as shared.
    Signatures: the rests and places of those that fall in a bucket.
    """

    def run(batches) -> Iterator[pa.RecordBatch]:
        sign, chunk, held = Signatures(threshold), TaskContext.get().partitionId() << 32, 0
        places: dict[int, int] = {}
        signatures: list[np.ndarray] = []
        for batch in ar.slices(batches):
            sets = ngram_sets(batch, size)
            keys = [set_key(s) if len(s) else None for s in sets]
            at: list[tuple] = []
            for tokens, key in zip(sets, keys):
                if key is None or key in places:
                    at.append((None, None))
                    continue
                if held > CHUNK_SIGNATURES or len(places) == 1 << 16:
                    yield from _buckets(chunk, list(places), signatures, bits)
                    chunk, held, places, signatures = chunk + 1, 0, {}, []
                at.append((chunk, len(places)))
                places[key] = len(places)
                signatures.append(sign.of(tokens))
                held += len(signatures[-1])
            yield _rows(doc_id=batch["doc_id"], text_key=batch["text_key"], n_shingles=[len(s) for s in sets], set_key=keys,
                        chunk=[c for c, _ in at], place=[p for _, p in at])
        if places:
            yield from _buckets(chunk, list(places), signatures, bits)
    return run


def _repeated(batches) -> Iterator[pa.RecordBatch]:
    """Map rows sorted by bucket to the chunk and place of every set with a signature that several chunks hold."""
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("bucket", "chunk", "rests", "places"))))
    for _, same in groupby(rows, key=itemgetter(0)):
        _, chunks, rests, places = zip(*same)
        rest = np.frombuffer(b"".join(rests), np.uint32)
        order = np.argsort(rest)
        equal = rest[order][1:] == rest[order][:-1]
        held = order[np.append(equal, False) | np.append(False, equal)]
        if len(held):
            chunk = np.repeat(np.array(chunks), [len(r) // 4 for r in rests])[held]
            place = np.frombuffer(b"".join(places), np.uint16)[held].astype(np.int64)
            found = np.unique(np.stack([chunk, place]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["chunk", "place"])


def _signed(threshold: Fraction, size: int):
    """Map batches of (set_key, text) to rows of set_key and signature, and rows of set_key, range and sketch."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        sign = Signatures(threshold)
        for batch in ar.slices(batches):
            sets, keys = ngram_sets(batch, size), np.asarray(batch["set_key"])
            found = [sign.of(s) for s in sets]
            own = [(key, *x) for key, s in zip(keys.tolist(), sets) for x in sign.sketches(s)]
            n, m = sum(len(f) for f in found), len(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(np.repeat(keys, [len(f) for f in found]), np.array([o[0] for o in own], np.int64))),
                 pa.concat_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.nulls(m, pa.int64())]),
                 pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array([o[1] for o in own], pa.int64())]),
                 pa.concat_arrays([pa.nulls(n, pa.binary()), pa.array([o[2] for o in own], pa.binary())])],
                ["set_key", "signature", "at", "sketch"])
    return run


def _hubs(batches) -> Iterator[pa.RecordBatch]:
    """Map rows sorted by signature and set to each set beside the first holder of its signature, without the first holder's own row."""
    last, hub = None, None
    for batch in batches:
        sign, key = np.asarray(batch["signature"]), np.asarray(batch["set_key"])
        if not len(sign):
            continue
        new = np.append(sign[0] != last, sign[1:] != sign[:-1])
        first = np.where(new, np.arange(len(sign)), -1)
        first = np.maximum.accumulate(first)
        hubs = np.where(first < 0, hub if hub is not None else 0, key[first])
        last, hub = sign[-1], hubs[-1]
        pairs = np.unique(np.stack([key, hubs])[:, key != hubs], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["set_key", "hub"])


def alike(sketches: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray]]:
    """Connect rows that disagree in at most ``most`` columns: a row and rows that it reaches first, until all are reached."""
    left = np.arange(len(sketches))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            i = queue.pop()
            near = (sketches[left] != sketches[i]).sum(axis=1) <= most
            if near.any():
                yield int(i), left[near]
                queue.extend(left[near])
                left = left[~near]


def _candidates(threshold: Fraction):
    """Map sketches sorted by meeting to links between sets whose sketches allow one."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        sign = Signatures(threshold)
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("group", "at", "set_key", "sketch"))))
        for (_, at), same in groupby(rows, key=itemgetter(0, 1)):
            held = dict(r[2:] for r in same)  # a repeated row brings its set again
            keys, a, b = np.array(list(held)), [], []
            for i, near in alike(np.frombuffer(b"".join(held.values()), np.uint8).reshape(len(keys), -1), sign.differ(at)):
                a.append(keys[near])
                b.append(np.full(len(near), keys[i]))
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["set_key", "hub"])
    return run


def tree_join(sets: list[np.ndarray], threshold: Fraction, block: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Each set's number and the numbers of the sets it links with.

    ``block``: if given, only sets of different blocks are compared.
    """
    n_sets, sizes = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n_sets), sizes)
    token, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[code] > 1  # an n-gram of one set adds to no overlap
    rank = np.empty(len(token), np.int64)
    rank[np.argsort(-count, kind="stable")] = np.arange(len(token))
    path_of, where = rank[code[shared]], owner[shared]
    order = np.lexsort((where, path_of))
    holders = np.split(where[order], np.flatnonzero(np.diff(path_of[order])) + 1)
    in_set = np.lexsort((path_of, where))
    paths = np.split(path_of[in_set], np.cumsum(np.bincount(where, minlength=n_sets))[:-1])
    p, q = threshold.numerator, threshold.numerator + threshold.denominator
    overlap = np.zeros(n_sets, np.int64)
    above: np.ndarray = np.zeros(0, np.int64)  # the path whose n-grams are counted in overlap
    for i in sorted(range(n_sets), key=lambda k: paths[k].astype(">i8").tobytes()):
        path = paths[i]
        m = min(len(above), len(path))
        differ = np.flatnonzero(above[:m] != path[:m])
        depth = int(differ[0]) if len(differ) else m
        for t in above[depth:]:
            overlap[holders[t]] -= 1
        need = -(-p * (sizes + sizes[i]) // q)
        need[i] = sizes.sum() + 1
        if block is not None:
            need[block == block[i]] = sizes.sum() + 1
        while (overlap + (len(path) - depth) >= need).any():
            if depth == len(path):
                yield i, np.flatnonzero(overlap >= need)
                break
            for t in path[depth:depth + _CHECK_EVERY]:
                overlap[holders[t]] += 1
            depth = min(len(path), depth + _CHECK_EVERY)
        above = path[:depth]


def _join_families(threshold: Fraction):
    """Map batches sorted by (family, block pair) to links: one row for each set that has any."""

    def links(rows: list[tuple]) -> tuple[list, list, list]:
        unique = {r[1]: r for r in rows}  # a repeated row brings its set again
        keys = list(unique)
        sets = [np.frombuffer(r[3], np.uint64) for r in unique.values()]
        copies = np.array([r[2] for r in unique.values()])
        block = np.array([r[4] for r in unique.values()]) if rows[0][5] else None
        linked, count, label = [], [], np.arange(len(keys))
        for i, found in tree_join(sets, threshold, block):
            linked.append(i)
            count.append(int(copies[found].sum()))
            joined = np.unique(label[np.append(found, i)])
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
        return [keys[i] for i in linked], [keys[label[i]] for i in linked], count

    def run(batches) -> Iterator[pa.RecordBatch]:
        now, rows = None, []

        def flush():
            if len(rows) > 1:
                a, b, n = links(rows)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(n, pa.int64())], ["set_key", "root", "n_links"])

        for batch in batches:
            columns = [batch[c] for c in ("group", "set_key", "copies", "tokens", "block", "apart")]
            for k in range(batch.num_rows):  # one row at a time: a batch may hold many families
                row = tuple(c[k].as_py() for c in columns)
                if row[0] != now:
                    yield from flush()
                    now, rows = row[0], []
                rows.append(row)
        yield from flush()
    return run


def similar_documents(docs: DataFrame, folder: str, threshold: Fraction = Fraction(9, 10), size: int = 3,
                      block_tokens: int = BLOCK_TOKENS, meeting_sets: int = MEETING_SETS) -> DataFrame:
    """One row for each document with the component of linked documents it belongs to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A word is
    a run of anything but ASCII white space, A-Z in lower case.  The set of a
    text holds its distinct ``size``-word n-grams; a shorter text has its whole
    sequence as the only one.  Null, empty and blank texts have an empty set and
    link with nothing.

    Returns doc_id, text_key (hash of the text, which tells repeated ids apart),
    n_shingles, n_links (other documents it links with) and component_id, the
    smallest doc_id reachable by links.  Null ids are larger than any other; a
    component of null ids only has a null component_id.  component_key tells
    components apart, also those, and is null for an empty set.  ``folder``
    takes intermediate tables.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    bits = min(30, 12 + max(0, docs.count() >> 20).bit_length())  # buckets grow with the documents, so their size does not
    described = stored(rows.mapInArrow(_describe(threshold, size, bits), _SCHEMA), f"{folder}/marks")
    marks = described.where("n_shingles is not null").select("doc_id", "text_key", "n_shingles", "set_key")
    sets = marks.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))

    packed = described.where("bucket is not null").select("bucket", "chunk", "rests", "places")
    repeated = packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_repeated, "chunk long, place long").distinct()
    near = described.where("shared is not null").select(F.col("shared").alias("set_key"))
    held = repeated.join(described.where("place is not null").select("chunk", "place", "set_key"), ["chunk", "place"]).select("set_key").unionByName(near).distinct()
    members = stored(marks.where("set_key is not null").groupBy("set_key")
                     .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("row"), F.count("*").alias("copies"), F.max("n_shingles").alias("n"))
                     .join(held, "set_key").select("set_key", "copies", "n", "row.doc_id", "row.text_key"), f"{folder}/members")

    signed = stored(texts_of(rows, members.select("set_key", "doc_id", "text_key"), "set_key").mapInArrow(_signed(threshold, size), "set_key long, signature long, at long, sketch binary"), f"{folder}/signed")
    hubs = (signed.where("signature is not null").select("signature", "set_key").repartition("signature").sortWithinPartitions("signature", "set_key")
            .mapInArrow(_hubs, "set_key long, hub long").distinct())
    hubs = stored(hubs, f"{folder}/hubs")
    met = hubs.unionByName(hubs.select(F.col("hub").alias("set_key"), "hub").distinct())
    meetings = met.groupBy("hub").agg(F.ceil(F.count("*") / meeting_sets).alias("blocks"))
    sketches = signed.where("sketch is not null").select("set_key", "at", "sketch").join(met.join(meetings, "hub"), "set_key")
    agreed = (in_blocks(sketches, "hub").repartition("group").sortWithinPartitions("group", "at").select("group", "at", "set_key", "sketch")
              .mapInArrow(_candidates(threshold), "set_key long, hub long"))
    families = stored(components(agreed, f"{folder}/families"), f"{folder}/family")

    members = members.join(families.select(F.col("node").alias("set_key"), F.col("component").alias("family")), "set_key")
    volume = members.groupBy("family").agg(F.ceil(F.sum("n") / block_tokens).alias("blocks"))
    wanted = stored(members.join(volume, "family").drop("n"), f"{folder}/wanted")
    tokens = (texts_of(rows, wanted, "family", "set_key", "blocks", "copies")
              .mapInArrow(tokens_of(size), "family long, set_key long, blocks long, copies long, tokens binary"))
    links = stored(in_blocks(tokens, "family").repartition("group").sortWithinPartitions("group").select("group", "set_key", "copies", "tokens", "block", "apart")
                   .mapInArrow(_join_families(threshold), "set_key long, root long, n_links long"), f"{folder}/links")

    joined = components(links.select("set_key", "root"), f"{folder}/components").withColumnRenamed("node", "set_key")
    degree = links.groupBy("set_key").agg(F.sum("n_links").alias("n_links"))
    classes = sets.join(joined, "set_key", "left").join(degree, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    least = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = stored(classes.join(least, "component").select("set_key", F.col("component").alias("component_key"), "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), f"{folder}/classes")
    return marks.join(classes, "set_key", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "component_key")


def one_of_each_group(docs: DataFrame, folder: str, threshold: Fraction = Fraction(9, 10), size: int = 3) -> DataFrame:
    """``docs`` without near copies: of each component the document with the smallest id stays, ties by text hash.

    Documents with an empty set stay.  Rows equal in id and text stay or go together.
    """
    found = similar_documents(docs, folder, threshold, size)
    grouped = found.where("n_links > 0")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    first = grouped.groupBy("component_key").agg(F.min(row).alias("first"))
    gone = grouped.join(first, "component_key").where(~row.eqNullSafe(F.col("first"))).select("doc_id", "text_key").distinct()
    return without_rows(docs, stored(gone, f"{folder}/gone"))
