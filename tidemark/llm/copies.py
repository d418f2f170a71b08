"""Exact deduplication of documents as a stream over keyed state.

The state holds one entry for each distinct normalised text, for good: its
digest, the id of the document that stays, and where that document's full text
lies (file and row).  It lives in RocksDB on the executors' disks, with
checkpoints in the shared folder, so it outgrows memory safely, survives lost
executors, and a later run with the same folder goes on from it.  A digest that
the state has already seen is only a hit: the full bytes of all hits are
compared before a document counts as a copy, those of earlier runs read again
from where they lie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import arrays as ar
from tidemark.llm.tables import sized, stored

_SPACE = b" \t\n\x0b\x0c\r"
_PRINT = "doc_id long, n_points long, digest binary, file string, at long"
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # else each partition reserves disk for logs that stay small
}


def sha256(body: bytes) -> bytes:
    return hashlib.sha256(body).digest()


def _body(text: str | None) -> bytes:
    return (text or "").encode().translate(None, _SPACE)


def _prints(digest: Callable[[bytes], bytes], full: bool):
    """Map batches of documents to their fingerprints; ``full`` adds the normalised bytes."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in ar.slices(batches):
            texts = batch["text"].to_pylist()
            bodies = [_body(t) for t in texts]
            columns = {"doc_id": batch["doc_id"], "n_points": pa.array([len(t or "") for t in texts], pa.int64()),
                       "digest": pa.array([digest(b) for b in bodies], pa.binary()), "file": batch["file"], "at": batch["at"]}
            yield pa.RecordBatch.from_pydict(columns | ({"body": pa.array(bodies, pa.binary())} if full else {}))
    return run


def _located(docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, text and the file and row where each document lies; a frame that is no file scan is written first."""
    try:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    except AnalysisException:
        return _located(stored(docs.select("doc_id", "text"), f"{folder}/texts/{uuid4().hex}"), folder)


def _first() -> F.Column:
    """The order in which documents of one text are preferred: most code points, then smallest id."""
    return F.min(F.struct((-F.col("n_points")).alias("less"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "file", "at")).alias("best")


def _stream(prints: str, folder: str, spark) -> DataFrame:
    """Feed the fingerprint files that the state has not seen yet to it; the latest entry of every digest."""
    before = {k: spark.conf.get(k, None) for k in _STATE_STORE}
    for k, v in _STATE_STORE.items():
        spark.conf.set(k, v)
    try:
        entries = spark.readStream.schema(_PRINT).parquet(prints).groupBy("digest").agg(_first(), F.count("*").alias("group_size"))
        query = (entries.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/state").trigger(availableNow=True)
                 .foreachBatch(lambda df, epoch: df.write.mode("overwrite").parquet(f"{folder}/entries/epoch={epoch}")).start())
        query.awaitTermination()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    written = spark.read.parquet(f"{folder}/entries")
    return written.groupBy("digest").agg(F.max(F.struct("group_size", "best")).alias("e")).select("digest", "e.group_size", "e.best")


def _known(spark, prints: str) -> DataFrame | None:
    """Fingerprints of earlier runs, if there are any."""
    try:
        return spark.read.parquet(prints)
    except AnalysisException:
        return None


def _read_again(places: DataFrame) -> DataFrame:
    """Documents of earlier runs by file and row."""
    spark, files = places.sparkSession, [unquote(r.file) for r in places.select("file").distinct().collect()]
    if not files:
        return spark.createDataFrame([], "doc_id long, text string, file string, at long")
    return _located(spark.read.parquet(*files), "").join(places, ["file", "at"], "left_semi").select("doc_id", "text", "file", "at")


def find_copies(docs: DataFrame, folder: str, digest: Callable[[bytes], bytes] = sha256) -> DataFrame:
    """One row for each document with the document of the same text that stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts are
    the same when they are equal without ASCII white space; null counts as
    empty.  Of these the document with the most code points stays, then the one
    with the smallest id (null is the largest), then the first in file order.

    Returns doc_id, keep_id, group_size, kept, digest, and with file and at,
    keep_file and keep_at the places of the document and of the one that stays.
    ``digest`` may be any function of the bytes: texts that collide are told apart.

    ``folder`` keeps the state and intermediate tables.  A later call with the
    same folder also counts the documents of earlier calls, which must still lie
    in their files with columns doc_id and text.  A document is known by its
    file and row, so giving it again changes nothing.
    """
    spark, rows = docs.sparkSession, _located(docs, folder)
    earlier, new = _known(spark, f"{folder}/prints"), rows
    if earlier is not None:
        new = rows.join(earlier.select("file", "at"), ["file", "at"], "left_anti").select(*rows.columns)
        earlier = stored(earlier.join(rows.select("file", "at"), ["file", "at"], "left_anti"), f"{folder}/earlier")
    new.mapInArrow(_prints(digest, False), _PRINT).write.mode("append").parquet(f"{folder}/prints")
    prints = spark.read.schema(_PRINT).parquet(f"{folder}/prints")
    entries = stored(_stream(f"{folder}/prints", folder, spark), f"{folder}/latest")

    hits = sized(entries.where("group_size > 1").select("digest"))
    texts = rows if earlier is None else rows.unionByName(_read_again(earlier.join(hits, "digest", "left_semi").select("file", "at")))
    full = texts.mapInArrow(_prints(digest, True), f"{_PRINT}, body binary").join(hits, "digest", "left_semi")
    bodies = stored(full.groupBy("digest", "body").agg(F.count("*").alias("n")).groupBy("digest").agg(F.count("*").alias("bodies")).where("bodies > 1"), f"{folder}/collisions")
    found = prints.join(entries, "digest")
    if not bodies.isEmpty():
        apart = full.join(sized(bodies.select("digest")), "digest", "left_semi")
        own = apart.groupBy("digest", "body").agg(_first(), F.count("*").alias("group_size"))
        told = apart.join(own, ["digest", "body"]).drop("body")
        found = found.join(sized(bodies.select("digest")), "digest", "left_anti").unionByName(told)
    if earlier is not None:
        found = found.join(rows.select("file", "at"), ["file", "at"], "left_semi")
    return found.select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        ((F.col("file") == F.col("best.file")) & (F.col("at") == F.col("best.at"))).alias("kept"),
        "digest", "file", "at", F.col("best.file").alias("keep_file"), F.col("best.at").alias("keep_at"))


def without_copies(docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one document of each text, all columns kept."""
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    except AnalysisException:
        return without_copies(stored(docs, f"{folder}/docs/{uuid4().hex}"), folder)
    gone = stored(find_copies(docs, folder).where("not kept").select(F.col("file").alias("_file"), F.col("at").alias("_at")), f"{folder}/gone")
    return placed.join(sized(gone), ["_file", "_at"], "left_anti").select(*docs.columns)
