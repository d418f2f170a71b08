"""The operators applied to stored tables: one function of (spark, root) for each job.

``root`` holds ``<table>.parquet`` files or folders.  A job reads its whole
table.  Intermediate tables go to a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (centroids, copies, decontamination, importance, languages, licenses, minhash, packing, page_text, pieces, quality,
                          secret_scan, similarity)
from tidemark.session import run_folder
from tidemark.sources.tables import read_table


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Each document with the one of equal text that stays, the size of their group and the SHA-256 of their text."""
    found = copies.find_copies(read_table(spark, root, "documents"), run_folder(spark, "exact-copies"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document; one document in five, by a hash of its id, is held out of training."""
    held = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(5)) == 0
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", held.alias("held_out"))
    model = languages.fit(docs.where("not held_out"))
    return languages.predict(docs, model, ["doc_id", "held_out"])


def benchmark_words(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and which items."""
    found = decontamination.find_benchmark_words(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), run_folder(spark, "benchmark-words"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Every paragraph of the documents that declares a licence, with its family."""
    docs = read_table(spark, root, "documents")
    return licenses.find_licences(docs, licenses.fit(spark, docs))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Documents as packed token ids in files, read back: where each starts, its number of ids and their checksum."""
    path = run_folder(spark, "token-files")
    packing.write_token_files(read_table(spark, root, "documents"), path, _tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return packing.read_token_files(spark, path)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Numbers and positions of secrets in each document."""
    found = secret_scan.find_secrets(read_table(spark, root, "documents"), run_folder(spark, "secrets"))
    counts = [F.size(k).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex", "linked")]
    return found.select("doc_id", *counts[:3], F.sha2("base", 256).alias("base_sha256"), "spans", counts[3])


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of each document, and whether decoding them gives its text back."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = pieces.encode(docs, pieces.load(_tokenizer_file("piece_bpe_32k.model")), decoded=True)
    return found.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is of good quality, from its text and its site, and whether it stays."""
    found = quality.assess(read_table(spark, root, "documents"), read_table(spark, root, "labels"), run_folder(spark, "quality"))
    return found.select("doc_id", "p_text", "p_host", "p_path", "quality", (F.col("quality") >= 0.5).alias("kept"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each web page."""
    pages = read_table(spark, root, "pages")
    return page_text.extract(pages, page_text.learn(pages))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    found = similarity.similar_documents(read_table(spark, root, "documents"), run_folder(spark, "similar"))
    return found.select("doc_id", "n_shingles", "component_id", "n_links")


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of each embedding among eight, with the inertia of the clusters and a checksum of each centroid."""
    found = centroids.cluster_vectors(read_table(spark, root, "embeddings"), run_folder(spark, "vector-clusters"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much the words of each document resemble the benchmark's, and a draw of five in a hundred by that weight."""
    found = importance.draw(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), run_folder(spark, "benchmark-like"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of each document by MinHash, and whether the document stays."""
    return minhash.near_copies(read_table(spark, root, "documents"), run_folder(spark, "near-copies"))
