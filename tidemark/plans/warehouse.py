"""Loading jobs: candle messages into the candle store, dimensions, archive, audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import add_seconds
from tidemark.operators import warehouse as wh
from tidemark.plans.common import Inputs, read_back
from tidemark.sources import messages as msg
from tidemark.sources import tables

CANDLE_OUT = list(msg.CANDLE_COLUMNS)


def classified(inp: Inputs, batch: DataFrame | None = None) -> DataFrame:
    src = inp.kline_update if batch is None else batch
    return msg.classify_messages(src, inp.market_symbol, inp.bar_interval)


def candle_decode(spark: SparkSession, root: str) -> DataFrame:
    """Typed candle rows of every valid raw message."""
    return msg.decode_messages(classified(Inputs(spark, root)))


def candle_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Invalid raw messages with a reason, written to a side table."""
    inp = Inputs(spark, root)
    out = msg.quarantine_messages(classified(inp))
    path = inp.folder("candle_quarantine") + "/kline_quarantine"
    out.write.mode("overwrite").parquet(path)
    return read_back(spark, path, out, ["msg_id", "received_at", "payload", "reason"])


def append_closed_candles(inp: Inputs, batch: DataFrame, store_path: str) -> DataFrame:
    """Append each new closed candle of ``batch`` to the store at ``store_path`` once.

    The store is the stored candle table plus whatever this store path has
    appended, so a rerun or an overlapping replay finds every key present.
    """
    candles = msg.closed_candles(msg.decode_messages(classified(inp, batch))).checkpoint(eager=True)
    candidates = wh.new_rows(candles, inp.kline_bar, wh.CANDLE_KEY, range_col="open_time")
    return wh.idempotent_append(inp.spark, candidates, store_path, wh.CANDLE_KEY, range_col="open_time")


def candle_idempotent_append(spark: SparkSession, root: str) -> DataFrame:
    """New closed candles appended to the candle store; a second run appends nothing."""
    inp = Inputs(spark, root)
    store = inp.folder("candle_append") + "/kline_appended"
    appended = append_closed_candles(inp, inp.kline_update, store)
    return appended.select(*CANDLE_OUT)


def candle_replay_backfill(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Bounded batch re-read by arrival time; appends the candles still missing."""
    inp = Inputs(spark, root)
    batch = inp.kline_update
    if start is not None:
        batch = batch.where(F.col("received_at") >= F.lit(start).cast("timestamp"))
    if end is not None:
        batch = batch.where(F.col("received_at") < F.lit(end).cast("timestamp"))
    store = inp.folder("candle_backfill") + "/kline_appended"
    return append_closed_candles(inp, batch, store).select(*CANDLE_OUT)


def closed_stream_candles(inp: Inputs) -> DataFrame:
    """Closed candles that only the message stream carries (not stored yet)."""
    candles = msg.closed_candles(msg.decode_messages(classified(inp)))
    return wh.new_rows(candles, inp.kline_bar.select(*wh.CANDLE_KEY), wh.CANDLE_KEY)


def full_history_frame(inp: Inputs) -> DataFrame:
    return wh.full_history(inp.kline_bar, closed_stream_candles(inp))


def candle_full_history(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars plus stream-only closed candles, stored rows winning on overlap."""
    return full_history_frame(Inputs(spark, root))


def warehouse_scan(spark: SparkSession, root: str, symbols=None, interval: str = "2h", start=None, end=None):
    """Stored candles of chosen symbols, one interval and a time range."""
    Inputs(spark, root)
    return tables.warehouse_scan(spark, root, symbols, interval, start, end)


def dim_upsert_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Symbol dimension extended with well-formed names seen in the stream."""
    inp = Inputs(spark, root)
    out = wh.dim_upsert(inp.market_symbol, msg.symbol_candidates(inp.kline_update))
    path = inp.folder("dim_symbol") + "/market_symbol"
    out.write.mode("overwrite").parquet(path)
    return read_back(spark, path, out, ["symbol_id", "symbol_name", "is_new"])


def dim_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Symbol and interval names beside every stored candle."""
    inp = Inputs(spark, root)
    return wh.dim_lookup(inp.kline_bar, inp.market_symbol, inp.bar_interval).select(
        "kline_id", "symbol_id", "symbol_name", "interval_id", "interval_name", "open_time", "close_price")


def fact_surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    """Replay-stable candle ids derived from the business key alone."""
    inp = Inputs(spark, root)
    return inp.kline_bar.select(*wh.CANDLE_KEY, wh.fact_key(*wh.CANDLE_KEY).alias("fact_id"))


def warehouse_write(spark: SparkSession, root: str) -> DataFrame:
    """Rule values written partitioned by interval and UTC day, with audit times filled."""
    inp = Inputs(spark, root)
    out = wh.with_created_at(inp.metric_value)
    path = inp.folder("metric_value") + "/metric_value"
    wh.write_partitioned_by_day(out, path, "calculating_at")
    cols = ["value_id", "symbol_id", "interval_id", "calculating_at", "metric_id", "metric_value", "created_at"]
    return spark.read.schema(out.withColumn("day", F.current_date()).schema).parquet(path).select(*cols)


def kline_archive(spark: SparkSession, root: str, cutoff=None, folder: str | None = None) -> DataFrame:
    """Move candles older than the cutoff from the current store to the history store.

    The current store is created from the stored candle table on first use.
    History receives only keys it lacks, then the current store is rewritten
    without the moved keys from a checkpointed copy, so the job can be rerun.
    """
    inp = Inputs(spark, root)
    folder = folder or inp.folder("kline_archive")
    current_path, history_path = folder + "/kline_current", folder + "/kline_history"
    bars = inp.kline_bar
    if not wh.exists(spark, current_path):
        bars.write.mode("overwrite").parquet(current_path)
    current = spark.read.schema(bars.schema).parquet(current_path)
    if cutoff is None:
        edge = add_seconds(bars.select(F.min("close_time")).scalar(), 30 * 86400)
    else:
        edge = F.lit(cutoff).cast("timestamp")
    _, moving = wh.archive_split(current, edge)
    wh.idempotent_append(spark, moving, history_path, ["kline_id"])
    history = spark.read.schema(bars.schema).parquet(history_path)
    keep = current.join(history.select("kline_id"), "kline_id", "left_anti").checkpoint(eager=True)
    keep.write.mode("overwrite").parquet(current_path)
    cols = ["kline_id", "symbol_id", "interval_id", "open_time", "close_time", "close_price"]
    cur = spark.read.schema(bars.schema).parquet(current_path).select(*cols, F.lit("current").alias("tier"))
    return cur.unionByName(history.select(*cols, F.lit("history").alias("tier")))


def constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts of key, foreign-key, enumeration and candle-shape rules."""
    inp = Inputs(spark, root)
    return wh.constraint_audit(inp.kline_bar, inp.market_symbol, inp.bar_interval, inp.metric_value,
                               inp.metric_rule, inp.trade_signal, inp.trade_result, inp.news_article, inp.news_tag)
