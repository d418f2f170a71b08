"""A training corpus from raw documents, stage by stage.

Each stage takes the documents that the one before kept and returns those it
keeps, with the columns of ``documents``; the last adds the ids of each text.
``run`` writes every stage's result under the shared checkpoint folder, so a
failed run loses no finished stage's work and no lineage grows.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from fractions import Fraction
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import copies, decontamination, pieces, quality, similarity
from tidemark.session import run_folder
from tidemark.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Size of the batches in which texts go to Python workers.  Executors and workers keep the memory of their largest batch,
#: and by default a batch holds ten thousand documents, however long.
BATCH_BYTES = "4m"


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` with the session's batches set to ``BATCH_BYTES``; it stays set, because results are computed when they are written."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, root)
    return run


@in_small_batches
def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text and site speak for good quality."""
    return quality.good_documents(docs, read_table(spark, root, "labels"), run_folder(spark, "good-quality"))


@in_small_batches
def one_of_each_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    return copies.without_copies(docs, run_folder(spark, "one-of-each-text"))


@in_small_batches
def one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 on five-word n-grams."""
    return similarity.one_of_each_group(docs, run_folder(spark, "one-of-near-copies"), Fraction(4, 5), 5)


@in_small_batches
def no_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with passages of benchmark items cut out; those that mostly consist of them go."""
    return decontamination.without_benchmark_passages(docs, read_table(spark, root, "benchmark"), run_folder(spark, "no-benchmark-passages"))


@in_small_batches
def with_piece_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with the SentencePiece ids of their texts."""
    return pieces.encode(docs, pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("quality", good_quality),
    ("exact copies", one_of_each_text),
    ("near copies", one_of_near_copies),
    ("benchmark passages", no_benchmark_passages),
    ("piece ids", with_piece_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` under ``root``."""
    folder, docs = run_folder(spark, "corpus"), read_table(spark, root, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
