"""Warehouse loading: keys, idempotent appends, dimensions, archive, audit."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidemark.functions.columns import add_seconds, utc_day

CANDLE_KEY = ("symbol_id", "interval_id", "open_time")


def exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, asked of whatever store holds it."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = hadoop.getFileSystem(spark._jsc.hadoopConfiguration())
    return found.exists(hadoop) and found.getFileStatus(hadoop).isDirectory()


def latest_per_key(batch: DataFrame, key_cols, order_cols) -> DataFrame:
    """First row per key under ``order_cols`` (the in-batch dedup step)."""
    w = Window.partitionBy(*key_cols).orderBy(*order_cols)
    return batch.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def new_rows(batch: DataFrame, target: DataFrame, key_cols, range_col: str | None = None) -> DataFrame:
    """Rows whose business key is not stored yet (batch must already be unique per key).

    With ``range_col`` (a key column such as a candle's open time) the stored
    side is first cut to the batch's [min, max] of that column as literal
    predicates, which reach the Parquet scan; an incremental batch then
    touches only the stored row groups (or time partitions) it can match.
    """
    if range_col is not None:
        lo, hi = batch.agg(F.min(range_col), F.max(range_col)).first()
        if lo is None:
            return batch
        target = target.where((F.col(range_col) >= F.lit(lo)) & (F.col(range_col) <= F.lit(hi)))
    return batch.join(target.select(*key_cols), list(key_cols), "left_anti")


BATCH = "batch"


def idempotent_append(spark: SparkSession, batch: DataFrame, path: str, key_cols, order_cols=None,
                      batch_id=None, range_col: str | None = None) -> DataFrame:
    """Append the rows of ``batch`` whose key the table at ``path`` lacks; returns what was appended.

    The batch is deduplicated first (an anti-join alone keeps in-batch
    repeats).  Each call writes its own ``batch=<id>`` directory in overwrite
    mode and ignores that directory when checking stored keys, so retrying a
    failed call with the same id (a stream's epoch) replaces its partial
    output instead of duplicating it.  The appended rows are returned by
    reading that directory back, which also cuts the lineage to the target.
    """
    key_cols = list(key_cols)
    batch_id = f"b-{batch_id if batch_id is not None else uuid.uuid4().hex[:16]}"
    if order_cols is not None:
        batch = latest_per_key(batch, key_cols, order_cols)
    if exists(spark, path):
        stored = spark.read.parquet(path)
        if BATCH in stored.columns:
            stored = stored.where(F.col(BATCH).cast("string") != F.lit(batch_id))
        batch = new_rows(batch, stored, key_cols, range_col)
    target = f"{path}/{BATCH}={batch_id}"
    batch.write.mode("overwrite").parquet(target)
    return spark.read.schema(batch.schema).parquet(target)


def fact_key(*cols) -> "F.Column":
    """A bigint id that depends only on a candle key (symbol, interval, open time).

    Keys inside the packed range (symbol id < 2^24, interval id < 32, open time
    in [1970, 2514) at whole seconds) map injectively to non-negative ids:
    symbol in bits 39-62, interval in bits 34-38, epoch seconds in bits 0-33.
    Anything else falls back to a negative 64-bit hash.
    """
    sym, itv, ts = (F.col(c) if isinstance(c, str) else c for c in cols)
    secs = F.unix_micros(ts)
    whole = (F.pmod(secs, F.lit(1_000_000)) == 0)
    s = F.floor(secs / F.lit(1_000_000)).cast("long")
    packed = (F.shiftleft(sym.cast("long"), 39) + F.shiftleft(itv.cast("long"), 34) + s)
    in_range = (sym >= 0) & (sym < 2 ** 24) & (itv >= 0) & (itv < 32) & whole & (s >= 0) & (s < 2 ** 34)
    hashed = -(F.pmod(F.xxhash64(sym, itv, ts), F.lit(2 ** 62))) - F.lit(1)
    return F.when(in_range, packed).otherwise(hashed)


def dim_lookup(facts: DataFrame, symbols: DataFrame, intervals: DataFrame) -> DataFrame:
    """Names beside candle facts; unmatched ids keep their row with a null name."""
    return (facts.join(symbols.select("symbol_id", "symbol_name"), "symbol_id", "left")
            .join(F.broadcast(intervals.select("interval_id", "interval_name")), "interval_id", "left"))


def dim_upsert(dim: DataFrame, candidates: DataFrame, id_col: str = "symbol_id",
               name_col: str = "symbol_name") -> DataFrame:
    """Existing rows unchanged plus new names with ids max+1.. in byte order of name.

    Names are numbered within blocks of equal first letters, after the number
    of names in the blocks before, so no task orders them all.
    """
    existing = dim.select(id_col, name_col, F.lit(False).alias("is_new"))
    fresh = candidates.select(name_col).distinct().join(dim.select(name_col), name_col, "left_anti")
    top = dim.select(F.coalesce(F.max(id_col), F.lit(0)).alias("_top"))
    fresh = fresh.withColumn("_block", F.substring(name_col, 1, 3))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = fresh.groupBy("_block").agg(F.count(F.lit(1)).alias("_size")) \
        .select("_block", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_block").orderBy(name_col))
    numbered = (fresh.join(blocks, "_block").withColumn("_n", F.col("_before") + place)
                .select((F.col("_n") + top.scalar()).cast("long").alias(id_col), name_col,
                        F.lit(True).alias("is_new")))
    return existing.unionByName(numbered)


def with_created_at(df: DataFrame, col: str = "created_at") -> DataFrame:
    """Fill a missing audit time with the write time."""
    return df.withColumn(col, F.coalesce(F.col(col), F.current_timestamp()))


def write_partitioned_by_day(df: DataFrame, path: str, time_col: str, extra=("interval_id",),
                             mode: str = "overwrite", files_per_partition: int = 1, salt_cols=None) -> None:
    """Write ``df`` partitioned by the given columns and the UTC day of ``time_col``.

    Rows are clustered by the partition columns first so each partition
    gets ``files_per_partition`` files instead of one per writing task.  For
    very large days, raise ``files_per_partition``: rows are then spread by
    a hash of ``salt_cols`` (default: every column) within each partition.
    """
    parts = [*extra, "day"]
    out = df.withColumn("day", utc_day(time_col))
    if files_per_partition > 1:
        salt = F.pmod(F.xxhash64(*(salt_cols or df.columns)), F.lit(files_per_partition))
        out = out.repartition(*parts, salt)
    else:
        out = out.repartition(*parts)
    out.write.mode(mode).partitionBy(*parts).parquet(path)


@contextmanager
def files_open_together(spark: SparkSession, most: int = 32):
    """Writes inside keep up to ``most`` partitions' files of a task open, instead of sorting its rows by partition first.

    For rows whose partition is decided before they multiply, such as the many values
    of a candle, the sort would hold or spill far more than the files do.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(most))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def archive_split(current: DataFrame, cutoff) -> tuple[DataFrame, DataFrame]:
    """(rows to keep current, rows to move to history) for a cutoff instant."""
    old = F.col("close_time") < cutoff
    return current.where(~old), current.where(old)


def full_history(stored: DataFrame, streamed: DataFrame, key_cols=CANDLE_KEY) -> DataFrame:
    """Stored bars plus streamed candles with no stored row; stored wins an overlap."""
    cols = ["symbol_id", "interval_id", "open_time", "close_time", "open_price", "high_price",
            "low_price", "close_price", "volume"]
    a = stored.select(*cols, F.lit("stored").alias("source"))
    b = streamed.select(*cols).join(stored.select(*key_cols), list(key_cols), "left_anti") \
        .withColumn("source", F.lit("stream"))
    return a.unionByName(b)


def constraint_audit(kline: DataFrame, symbols: DataFrame, intervals: DataFrame, values: DataFrame,
                     rules: DataFrame, signals: DataFrame, results: DataFrame, articles: DataFrame,
                     tags: DataFrame) -> DataFrame:
    """Violation counts of the stored tables' key, foreign-key, enum and shape rules.

    Each table is scanned once with conditional counts; foreign keys are
    checked with left joins against the parents.
    """
    itv = F.broadcast(intervals.select("interval_id", F.col("seconds").alias("_sec"), F.lit(1).alias("_itv")))
    sym = symbols.select("symbol_id", F.lit(1).alias("_sym"))
    o, h, l, c = (F.col(x) for x in ("open_price", "high_price", "low_price", "close_price"))
    k = (kline.join(sym, "symbol_id", "left").join(itv, "interval_id", "left")
         .agg(F.count_if((l > F.least(o, c)) | (h < F.greatest(o, c)) | (l > h)).alias("kline_bar.ohlc_order"),
              F.count_if(F.col("_sym").isNull()).alias("kline_bar.symbol_fk"),
              F.count_if(F.col("_itv").isNull()).alias("kline_bar.interval_fk"),
              F.count_if(F.col("_sec").isNull() |
                         (F.col("close_time") != add_seconds("open_time", F.col("_sec")))).alias("kline_bar.close_time")))
    mv = (values.join(F.broadcast(rules.select("metric_id", F.lit(1).alias("_r"))), "metric_id", "left")
          .agg(F.count_if(F.col("_r").isNull()).alias("metric_value.metric_fk")))
    tr = (results.join(signals.select("signal_id", F.lit(1).alias("_s")), "signal_id", "left")
          .agg(F.count_if(F.col("_s").isNull()).alias("trade_result.signal_fk")))
    levels_missing = (F.col("entry_price").isNull() | F.col("take_profit_price").isNull() |
                      F.col("stop_loss_price").isNull())
    ts = signals.agg(
        F.count_if(F.col("signal_type").isin("BUY", "SELL") & levels_missing).alias("trade_signal.levels"),
        F.count_if(~F.coalesce(F.col("signal_type").isin("BUY", "SELL", "SIDEWAY"), F.lit(False)))
        .alias("trade_signal.type_enum"))
    na = (articles.join(F.broadcast(tags.select("tag_id", F.lit(1).alias("_t"))), "tag_id", "left")
          .agg((F.count(F.lit(1)) - F.count_distinct("url")).alias("news_article.url_unique"),
               F.count_if(F.col("tag_id").isNotNull() & F.col("_t").isNull()).alias("news_article.tag_fk")))
    parts = []
    for frame in (k, mv, tr, ts, na):
        names = frame.columns
        parts.append(frame.select(F.explode(F.array(*[
            F.struct(F.lit(n).alias("check_name"), F.col(f"`{n}`").cast("long").alias("violations"))
            for n in names])).alias("x")).select("x.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
