"""Language identification from character n-grams.

A document is the mean of the TF-IDF vectors of its character n-grams (one to
three characters, lower case, hashed).  A sparse multinomial logistic regression
turns it into a language, with probabilities calibrated by a temperature.  Since
the model is linear, a text is scored by summing one table row for each n-gram.

Document frequencies count every training document.  The regression is fitted on
a bounded sample of them (``sample`` rows, as many of each language as possible),
whose n-gram vectors are computed on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import arrays as ar
from tidemark.llm.linear import Rows, softmax, temperature, train

N_FEATURES = 1 << 16
SAMPLE = 4_000


class Model(NamedTuple):
    """Languages, and a score of each hashed n-gram for each language."""

    languages: list[str]
    table: np.ndarray


def _points(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points of all texts, each text between two blanks, and text offsets; white space and digits are blanks."""
    texts = [" " + (t or "").lower() + " " for t in batch["text"].to_pylist()]
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    points[points < 0x41] = 0x20
    return points, np.concatenate([[0], np.cumsum([len(t) for t in texts])])


def _features(points: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams that start at each character (one column for each length); -1 for those with no letter or over a text's end."""
    out = np.full((len(points), 3), -1, np.int32)
    code, blank = np.zeros(len(points), np.uint32), np.ones(len(points), dtype=bool)
    last = np.zeros(len(points), dtype=bool)
    last[offsets[1:] - 1] = True
    ok = np.ones(len(points), dtype=bool)
    for k in range(3):
        m = len(points) - k
        if k:
            ok[:m] &= ~last[k - 1:k - 1 + m]
            ok[m:] = False
        code[:m] = (code[:m] + points[k:] + np.uint32(1)) * np.uint32(0x9E3779B1)
        blank[:m] &= points[k:] == 0x20
        use = ok & ~blank
        out[use, k] = ((code[use] ^ (code[use] >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(16)
    return out, offsets


def _vectors(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct features of each text and their shares."""
    grams, offsets = _features(*_points(batch))
    for a, b in zip(offsets, offsets[1:]):
        own = grams[a:b].ravel()
        index, count = np.unique(own[own >= 0], return_counts=True)
        yield index, count / max(count.sum(), 1)


def _frequencies(batches) -> Iterator[pa.RecordBatch]:
    """Number of a task's documents that have each feature; feature -1 counts the documents."""
    total, n = np.zeros(N_FEATURES, np.int64), 0
    for batch in ar.slices(batches):
        for index, _ in _vectors(batch):
            total[index] += 1
            n += 1
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1), pa.int64()), pa.array(np.append(total[at], n), pa.int64())], ["feature", "n"])


def _sampled(batches) -> Iterator[pa.RecordBatch]:
    for batch in ar.slices(batches):
        found = list(_vectors(batch))
        yield pa.RecordBatch.from_arrays([batch["label"], pa.array([i.astype(np.int32).tobytes() for i, _ in found], pa.binary()), pa.array([v.astype(np.float32).tobytes() for _, v in found], pa.binary())],
                                         ["label", "index", "share"])


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from ``text`` and the non-null ``lang`` of all rows of ``labelled``.

    The regression itself sees about ``sample`` distinct texts, drawn by their hash
    in equal number for each language, or all of a language that has fewer; so a
    text with many copies counts once there.  One in five of them sets the
    temperature.  Without labelled rows the model knows no language.
    """
    labelled = labelled.where("lang is not null and text is not null").select("text", F.col("lang").alias("label"))
    counts = {r.label: r.n for r in labelled.groupBy("label").agg(F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return Model([], np.zeros((N_FEATURES, 0), np.float32))
    frequency = labelled.select("text").mapInArrow(_frequencies, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    n_docs = int(frequency.n[frequency.feature == -1].iloc[0])
    idf = np.full(N_FEATURES, np.log(1 + n_docs))
    found = frequency[frequency.feature >= 0]
    idf[found.feature] = np.log((1 + n_docs) / (1 + found.n)) + 0.1

    share = sample / len(languages)
    rate = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, share / counts[k]))]), F.col("label"))
    rows = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < rate * (1 << 30)).dropDuplicates(["label", "text"])
    drawn = rows.mapInArrow(_sampled, "label string, index binary, share binary").toPandas().sort_values(["label", "index"], ignore_index=True)
    index = [np.frombuffer(x, np.int32) for x in drawn["index"]]
    value = [np.frombuffer(x, np.float32) * idf[i] for x, i in zip(drawn["share"], index)]
    label = np.searchsorted(languages, drawn["label"])
    back = np.arange(len(label)) % 5 == 4
    pick = lambda keep: Rows([x for x, k in zip(index, keep) if k], [x for x, k in zip(value, keep) if k])
    weights = train(pick(~back), label[~back], len(languages), N_FEATURES)
    held = pick(back)
    logits = np.array([v @ weights[i] for i, v in zip(held.index, held.value)]).reshape(-1, len(languages))
    return Model(languages, (idf[:, None] * weights / temperature(logits, label[back])).astype(np.float32))


def _classify(shared, keep: list[str]):
    def run(batches) -> Iterator[pa.RecordBatch]:
        model: Model = shared.value
        table = np.vstack([model.table, np.zeros((1, len(model.languages)), np.float32)])  # the last row is for no feature
        for batch in ar.slices(batches):
            points, offsets = _points(batch)
            grams, _ = _features(points, offsets)
            texts = batch["text"].to_pylist()
            known = [bool(model.languages) and any(map(str.isalpha, t or "")) for t in texts]
            language, score = ["und"] * len(texts), [0.0] * len(texts)
            if model.languages:
                sums = np.add.reduceat(table[grams[:, 0]] + table[grams[:, 1]] + table[grams[:, 2]], offsets[:-1], axis=0, dtype=np.float64)
                n = np.maximum(np.add.reduceat((grams >= 0).sum(axis=1), offsets[:-1]), 1)
                p = softmax(sums / n[:, None])
                for i in np.flatnonzero(known):
                    language[i], score[i] = model.languages[int(p[i].argmax())], float(p[i].max())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(language, pa.string()), pa.array(score, pa.float64())], [*keep, "lang_pred", "score"])
    return run


def predict(docs: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every document with ``lang_pred`` and its calibrated probability ``score``.

    A text that is null or has no letter is ``und`` with score 0.  Only the text
    is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, "text").mapInArrow(_classify(shared, keep), f"{fields}, lang_pred string, score double")
