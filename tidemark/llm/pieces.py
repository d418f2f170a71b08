"""SentencePiece encoding and decoding over a relational lattice.

The words that a corpus repeats are encoded in Spark.  All their substrings up to
the longest piece are exploded and joined to the piece table; the matches are the
edges of each word's lattice, and a fold over them with SQL's ``aggregate`` finds
the segmentation: the best total score (Viterbi) for unigram models, the order of
merges for BPE models, whose ids a sum of scores does not reproduce.  The result
is a table of words of bounded size that every task can hold.  Rare words outside
it are segmented where they occur, by the same rule, so every text is encoded
whole and word frequencies never decide what the ids are.

Texts are cut before each run of spaces; no piece crosses such a cut.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import arrays as ar
from tidemark.llm.units import Ids, UnitTable, flattened, gather, unit_hashes

SPACE = "▁"
#: Words in the shared table (about 50 bytes each) and the longest that the lattice takes.
MOST_WORDS, MOST_CHARS = 200_000, 24
#: Tasks that share the lattice: its words are few bytes and much work, so they are not left to be merged by size.
LATTICE_TASKS = 64


class Model(NamedTuple):
    """Pieces by id with their scores, ids of the pieces for single bytes, and whether ids follow merges."""

    pieces: list[str]
    scores: list[float]
    kinds: list[str]
    merges: bool


def load(model_file: str) -> Model:
    """Pieces and scores of a SentencePiece model file."""
    import sentencepiece

    m = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(m.get_piece_size())
    kinds = ["byte" if m.is_byte(i) else "control" if m.is_control(i) or m.is_unknown(i) or m.is_unused(i) else "text" for i in ids]
    scores = [m.get_score(i) for i in ids]
    own = [s for s, k in zip(scores, kinds) if k == "text"]
    return Model([m.id_to_piece(i) for i in ids], scores, kinds, all(s == int(s) for s in own))  # BPE scores are ranks


def _byte_ids(model: Model) -> dict[int, int]:
    return {int(p[3:5], 16): i for i, (p, k) in enumerate(zip(model.pieces, model.kinds)) if k == "byte"}


def _viterbi(edges: Column, n: Column) -> Column:
    """Ids of the path over all ``n`` characters with the highest sum of scores; of equal ones that with the later last cut."""
    first = F.array(F.struct(F.lit(0.0).alias("score"), F.lit(0).alias("start"), F.array().cast("array<int>").alias("ids")))

    def to(best, j):
        ends = F.filter(edges, lambda e: e["end"] == j)
        return F.concat(best, F.array(F.array_max(F.transform(ends, lambda e: F.struct(
            (F.element_at(best, e["start"] + 1)["score"] + e["score"]).alias("score"), e["start"].alias("start"), F.concat(F.element_at(best, e["start"] + 1)["ids"], e["ids"]).alias("ids"))))))
    return F.aggregate(F.sequence(F.lit(1), n), first, to, lambda best: F.element_at(best, -1)["ids"])


def _let(value: Column, then) -> Column:
    """``then`` applied to a value that is computed once, not at each use."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _merged(edges: Column, n: Column) -> Column:
    """Ids after joining, again and again, the leftmost of the best-scored pairs of neighbours that make a piece."""

    def step(cuts, _):
        pair = lambda e: _let(F.array_position(cuts, e["start"]), lambda at: (at > 0) & (F.get(cuts, (at + 1).cast("int")) == e["end"]))
        best = F.array_min(F.transform(F.filter(edges, pair), lambda e: F.struct((-e["score"]).alias("less"), e["start"].alias("start"), e["end"].alias("end"))))
        return _let(best, lambda b: F.when(b.isNull(), cuts).otherwise(F.filter(cuts, lambda c: (c <= b["start"]) | (c >= b["end"]))))

    def ids(cuts):
        own = F.filter(edges, lambda e: _let(F.array_position(cuts, e["start"]), lambda at: (at > 0) & (F.get(cuts, at.cast("int")) == e["end"])))
        return F.flatten(F.transform(own, lambda e: e["ids"]))
    return _let(F.aggregate(F.sequence(F.lit(2), n + 1), F.sequence(F.lit(0), n), step), ids)


def encode_words(words: DataFrame, model: Model) -> DataFrame:
    """word and ids of every distinct non-empty ``word``, spaces written as spaces, by the lattice."""
    spark = words.sparkSession
    table = spark.createDataFrame([(p, i, s) for i, (p, s, k) in enumerate(zip(*model[:3])) if k == "text"], "piece string, id int, score double")
    longest = max((len(p) for p, k in zip(model.pieces, model.kinds) if k == "text"), default=1)
    bytes_of = F.transform(F.sequence(F.lit(1), F.octet_length("part")), lambda i: F.element_at(
        F.lit([_byte_ids(model).get(b, 0) for b in range(256)]), F.conv(F.hex(F.substring(F.col("part").cast("binary"), i, F.lit(1))), 16, 10).cast("int") + 1))
    n = F.length("word")
    spans = (words.select("word").repartition(LATTICE_TASKS, "word").distinct().withColumn("text", F.translate("word", " ", SPACE))
             .select("word", "text", F.explode(F.sequence(F.lit(0), n - 1)).alias("start"))
             .select("word", "text", "start", F.explode(F.sequence(F.col("start") + 1, F.least(n, F.col("start") + longest))).alias("end"))
             .select("word", "start", "end", F.expr("substring(text, start + 1, end - start)").alias("part")))
    edges = spans.join(F.broadcast(table), spans["part"] == table["piece"], "left").where("id is not null or end = start + 1")
    edge = F.struct("start", "end", F.coalesce("score", F.lit(-1e9)).alias("score"), F.when(F.col("id").isNotNull(), F.array("id")).otherwise(bytes_of).alias("ids"))
    lattice = edges.groupBy("word").agg(F.array_sort(F.collect_list(edge)).alias("edges"))
    return lattice.select("word", (_merged if model.merges else _viterbi)(F.col("edges"), F.length("word")).alias("ids"))


class Segmenter:
    """The lattice's rules for one word at a time."""

    def __init__(self, model: Model):
        self.rank = {p: (s, i) for i, (p, s, k) in enumerate(zip(*model[:3])) if k == "text"}
        self.bytes, self.merges = _byte_ids(model), model.merges
        self.longest = max(map(len, self.rank), default=1)

    def ids(self, word: str) -> list[int]:
        word = word.replace(" ", SPACE)
        parts = self._merge(word) if self.merges else self._best(word)
        return [i for p in parts for i in ([self.rank[p][1]] if p in self.rank else [self.bytes.get(b, 0) for b in p.encode()])]

    def _merge(self, word: str) -> list[str]:
        part, after, before = list(word), list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(part) and (both := part[i] + part[after[i]]) in self.rank:
                heapq.heappush(queue, (-self.rank[both][0], i, both))
        for i in range(len(part)):
            offer(i)
        while queue:
            _, i, both = heapq.heappop(queue)
            j = after[i]
            if not part[i] or j >= len(part) or part[i] + part[j] != both:
                continue
            part[i], part[j], after[i] = both, "", after[j]
            if after[i] < len(part):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [p for p in part if p]

    def _best(self, word: str) -> list[str]:
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            best.append(max((best[a][0] + (self.rank[word[a:end]][0] if word[a:end] in self.rank else -1e9), a)
                            for a in range(max(0, end - self.longest), end) if end == a + 1 or word[a:end] in self.rank))
        cuts = [len(word)]
        while cuts[-1]:
            cuts.append(best[cuts[-1]][1])
        return [word[a:b] for b, a in zip(cuts, cuts[1:])][::-1]


def _prefixed(column: pa.Array) -> pa.Array:
    """Texts with the space that a model puts before the first word; empty texts stay empty."""
    return pa.array([" " + t if t else "" for t in column.to_pylist()], pa.large_string())


def before_space_runs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of words: every document, and every space after another character."""
    starts = np.zeros(len(data) + 1, dtype=bool)
    starts[offsets] = True
    starts[1:-1] |= (data[1:] == 0x20) & (data[:-1] != 0x20)
    return np.flatnonzero(starts[:-1])


def _repeated(batches) -> Iterator[pa.RecordBatch]:
    """Words that a task has seen more than once, and how often."""
    hashes, counts, text = np.zeros(0, np.uint64), np.zeros(0, np.int64), {}
    for batch in ar.slices(batches):
        data, offsets = ar.text_bytes(_prefixed(batch["text"]))
        start = before_space_runs(data, offsets)
        end = np.append(start[1:], len(data))[:len(start)]
        unique, first, n = np.unique(ar.span_hashes(data, start, end), return_index=True, return_counts=True)
        raw = data.tobytes()
        again = (n > 1) & (end[first] - start[first] <= 4 * MOST_CHARS)
        for h, i in zip(unique[again].tolist(), first[again]):
            if h not in text:
                text[h] = raw[start[i]:end[i]].decode()
        hashes, at = np.unique(np.concatenate([hashes, unique[again]]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([counts, n[again]]), len(hashes)).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array([text[h] for h in hashes.tolist()], pa.string()), pa.array(counts, pa.int64())], ["word", "n"])


def word_table(docs: DataFrame, model: Model, most: int = MOST_WORDS) -> tuple[np.ndarray, Ids]:
    """Hashes and ids of the ``most`` words that tasks see repeated most often, encoded by the lattice."""
    words = docs.select("text").mapInArrow(_repeated, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = words.where(F.length("word").between(1, MOST_CHARS)).orderBy(F.desc("n"), "word").limit(most).select("word")
    found = encode_words(words, model).toPandas()
    data, offsets = ar.text_bytes(pa.array(found["word"].tolist(), pa.large_string()))
    order = np.argsort(hashes := unit_hashes(data, offsets[:-1], offsets[1:]))
    return hashes[order], flattened([found["ids"][i] for i in order])  # few large arrays: every worker holds them


def _table_of(shared, cache: dict = {}) -> tuple[UnitTable, np.ndarray, np.ndarray, np.ndarray]:
    """The worker's table of words, and the bytes of all pieces with their starts and sizes."""
    key = id(shared.value)
    if key not in cache:
        model, hashes, ids = shared.value
        rule = Segmenter(model)
        table = UnitTable(lambda texts: flattened([rule.ids(t) for t in texts]), cut=before_space_runs)
        table.add(hashes, *ids)
        spelled = [bytes([int(p[3:5], 16)]) if k == "byte" else p.replace(SPACE, " ").encode() if k == "text" else b"" for p, k in zip(model.pieces, model.kinds)]
        size = np.array([len(b) for b in spelled])
        cache.clear()
        cache[key] = table, np.frombuffer(b"".join(spelled), np.uint8), np.cumsum(size) - size, size
    return cache[key]


def decode(ids: np.ndarray, spelling: tuple[np.ndarray, np.ndarray, np.ndarray]) -> str:
    """Text of some ids, without the space before the first word."""
    flat, start, size = spelling
    text = gather(flat, start[ids], size[ids]).tobytes().decode(errors="replace")
    return text[1:] if text.startswith(" ") else text


def _encoded(shared, fields: list[str], decoded: bool):
    def run(batches) -> Iterator[pa.RecordBatch]:
        table, *spelling = _table_of(shared)
        for batch in ar.slices(batches):
            flat, sizes = table.ids(_prefixed(batch["text"]))
            edges = np.concatenate([[0], np.cumsum(sizes)])
            columns = [*(batch[f] for f in fields), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(flat, pa.int32()))]
            names = [*fields, "piece_ids"]
            if decoded:
                columns.append(pa.array([decode(flat[a:b], spelling) for a, b in zip(edges, edges[1:])], pa.string()))
                names.append("decoded")
            yield pa.RecordBatch.from_arrays(columns, names)
    return run


def encode(docs: DataFrame, model: Model, most: int = MOST_WORDS, decoded: bool = False) -> DataFrame:
    """``docs`` with ``piece_ids``, the ids of each text, and if asked for ``decoded``, the text they stand for.

    ``docs`` needs a ``text`` column and none of these names.  Null and empty
    texts have no ids.  Decoding gives every text back exactly, but for the
    character U+2581, which the model uses for a space.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, *word_table(docs, model, most)))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_encoded(shared, docs.columns, decoded), f"{fields}, piece_ids array<int>" + ", decoded string" * decoded)
