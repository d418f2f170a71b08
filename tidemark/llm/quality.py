"""Document quality from the text and from the site it comes from, by hierarchical empirical Bayes.

A classifier of text shape (shares of symbols, capitals and repeated words, word
and line lengths) gives each document a probability.  Sites add what their other
documents say: the mean of a host shrinks toward the mean of all documents and
the mean of a path toward that of its host, by strengths estimated from how much
hosts and paths really differ.  A site with few documents thus says little.  By
Bayes' rule the site's mean takes the place of the general one in a document's
odds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import arrays as ar
from tidemark.llm.linear import Rows, softmax, temperature, train
from tidemark.llm.tables import sized, stored, without_rows

#: Labelled documents that the classifier is trained on.
SAMPLE = 5_000
BINS = 16


def _table(chars: str) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(chars.encode())] = True
    return out


_UPPER = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = _table("0123456789")
_MARKS = _table(".,;:'\"-()?")
_SYMBOL = _table("!#$%&*+/<=>@[\\]^_`{|}~")


def shape(column: pa.Array) -> np.ndarray:
    """Shape of each text, every measure cut into ``BINS`` bins: one feature number for each text and measure."""
    data, offsets = ar.text_bytes(column)
    n = np.maximum(np.diff(offsets), 1)
    w = ar.words(data, offsets, ar.NOT_SPACE)
    edges = ar.group_edges(w.doc, len(column))
    n_words = np.maximum(np.diff(edges), 1)
    hashes = ar.span_hashes(data, w.start, w.end)
    different = np.array([len(np.unique(hashes[a:b])) for a, b in zip(edges, edges[1:])])

    def share(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags[data])])
        return np.diff(total[offsets]) / n
    line = _table("\n")
    measures = [share(_UPPER) * 4, share(_DIGIT) * 4, share(_MARKS) * 8, share(_SYMBOL) * 4, share(line) * 20,
                different / n_words, np.log1p(np.diff(edges)) / 10, n / n_words / 20]
    bins = np.minimum((np.stack(measures, axis=1) * BINS).astype(np.int64), BINS - 1)
    return bins + np.arange(len(measures)) * BINS


def _shapes(batches) -> Iterator[pa.RecordBatch]:
    for batch in ar.slices(batches):
        found = shape(batch["text"])
        yield pa.RecordBatch.from_arrays([batch["label"], pa.array([x.astype(np.int32).tobytes() for x in found], pa.binary())], ["label", "shape"])


def fit(docs: DataFrame, labels: DataFrame, folder: str, sample: int = SAMPLE) -> np.ndarray:
    """Log odds of good quality for each shape feature, from at most ``sample`` labelled documents.

    ``labels`` has doc_id and quality (1 is good).  Without both kinds of label
    every document gets even odds.
    """
    drawn = labels.where("quality is not null").select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("label")).orderBy(F.xxhash64("_id")).limit(sample)
    drawn = stored(drawn, f"{folder}/labels")
    own = docs.select(F.col("doc_id").alias("_doc"), "text")  # other columns may have the names used here
    rows = own.join(F.broadcast(drawn), F.col("_doc") == F.col("_id")).select("label", "text").limit(2 * sample).mapInArrow(_shapes, "label int, shape binary").toPandas()
    rows = rows.sort_values(["shape", "label"], ignore_index=True).sample(frac=1, random_state=0)
    label, index = rows["label"].to_numpy(), [np.frombuffer(x, np.int32) for x in rows["shape"]]
    if len(np.unique(label)) < 2:
        return np.zeros(8 * BINS)
    ones = np.full(len(index[0]), 1.0 / np.sqrt(len(index[0])))
    back = np.arange(len(label)) % 5 == 4
    own = Rows([x for x, b in zip(index, back) if not b], [ones] * int((~back).sum()))
    weights = train(own, label[~back], 2, 8 * BINS, epochs=5)
    logits = np.array([ones @ weights[x] for x, b in zip(index, back) if b])
    weights = weights / temperature(logits, label[back]) * ones[0]
    return weights[:, 1] - weights[:, 0]


def _score(shared):
    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in ar.slices(batches):
            logit = shared.value[shape(batch["text"])].sum(axis=1)
            p = softmax(np.stack([np.zeros(len(logit)), logit], axis=1))[:, 1]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "text_key", "host", "path")), pa.array(p, pa.float64())], ["doc_id", "text_key", "host", "path", "p_text"])
    return run


def _level(parts: DataFrame, prior: Column) -> Column:
    """Documents' worth of evidence that a prior mean counts for, from groups with columns n, total and prior mean.

    The variance between groups is what their means vary beyond chance; the less
    there is, the more the prior counts.
    """
    chance = F.sum(prior * (1 - prior))
    spread = F.greatest(F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - prior, 2)) - chance, F.lit(1e-6) * F.sum("n")) / F.sum("n")
    return F.greatest(F.sum(F.col("n") * prior * (1 - prior)) / F.sum("n") / spread - 1, F.lit(1.0))


def assess(docs: DataFrame, labels: DataFrame, folder: str, host: str = "source", path: str = "lang", sample: int = SAMPLE) -> DataFrame:
    """One row for each document with its probabilities of good quality.

    ``docs`` needs doc_id, text and the columns named by ``host`` and ``path``
    (a part of a host); a null host or path is a group of its own.  Returns
    doc_id, text_key (hash of the text), p_text (text alone), p_host and p_path
    (means of the site, shrunk) and quality (all together).
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, folder, sample))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"), "text")
    scores = stored(rows.mapInArrow(_score(shared), "doc_id long, text_key long, host string, path string, p_text double"), f"{folder}/scores")
    paths = stored(scores.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("p_text").alias("total")), f"{folder}/paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    mean = paths.agg((F.sum("total") / F.sum("n")).alias("m")).first().m or 0.5
    strength = hosts.agg(_level(hosts, F.lit(mean)).alias("s")).first().s or 1.0
    hosts = hosts.select("host", ((F.col("total") + strength * mean) / (F.col("n") + strength)).alias("p_host"))
    sites = paths.join(hosts, "host")
    strength = sites.agg(_level(sites, F.col("p_host")).alias("s")).first().s or 1.0
    sites = sites.select("host", "path", "p_host", ((F.col("total") + strength * F.col("p_host")) / (F.col("n") + strength)).alias("p_path"))
    near = lambda p: F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    odds = lambda p: F.log(near(p) / (1 - near(p)))
    total = odds(F.col("p_text")) + odds(F.col("p_path")) - odds(F.lit(mean))
    return scores.join(sized(stored(sites, f"{folder}/sites")), ["host", "path"]).select("doc_id", "text_key", "p_text", "p_host", "p_path", (1 / (1 + F.exp(-total))).alias("quality"))


def good_documents(docs: DataFrame, labels: DataFrame, folder: str, least: float = 0.5, **options) -> DataFrame:
    """``docs`` without those whose quality is below ``least``."""
    found = assess(docs, labels, folder, **options)
    return without_rows(docs, stored(found.where(F.col("quality") < least).select("doc_id", "text_key").distinct(), f"{folder}/gone"))
