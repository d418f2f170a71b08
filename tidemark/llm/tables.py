"""Intermediate tables in the shared folder, and broadcasts of key tables whose size was checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a key table up to which it is broadcast (about 30 bytes a row); beyond, Spark shuffles both sides.
BROADCAST_ROWS = 2_000_000


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back: lineage ends there and later readers share one result."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(keys: DataFrame, rows: int | None = None, most: int = BROADCAST_ROWS) -> DataFrame:
    """The key table marked for broadcast if it has at most ``most`` rows; as it is otherwise."""
    return F.broadcast(keys) if (keys.count() if rows is None else rows) <= most else keys


def without_rows(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``gone`` names by doc_id and text_key, the hash of their text."""
    gone = sized(gone.select(F.col("doc_id").alias("_gone_id"), F.col("text_key").alias("_gone_key")))
    return docs.join(gone, docs["doc_id"].eqNullSafe(F.col("_gone_id")) & (F.xxhash64(docs["text"]) == F.col("_gone_key")), "left_anti")
