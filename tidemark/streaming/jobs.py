"""Streaming jobs: message dedup, live candles, candle ingest, indicators, sentiment.

Each job reads a landed table as a file stream with a declared schema and
checkpoints its progress, so a restart neither loses nor repeats work.
Files may land out of arrival order.  Sinks that must hold the earliest-received
row of each key therefore write one folder for each micro-batch, which a retry
replaces, and readers take the earliest row of each key over all folders; no
batch reads what earlier ones wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.columns import SERIES
from tidemark.operators import indicators as ind
from tidemark.operators import news as nw
from tidemark.operators import warehouse as wh
from tidemark.plans.common import Inputs
from tidemark.sources import messages as msg
from tidemark.streaming.state import LATE, SeriesState

MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("topic_partition", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("payload", T.StringType())])
CANDLES = T.StructType([
    T.StructField("symbol_id", T.LongType()), T.StructField("interval_id", T.LongType()),
    T.StructField("open_time", T.TimestampType()), T.StructField("close_time", T.TimestampType()),
    T.StructField("open_price", T.DecimalType(20, 10)), T.StructField("high_price", T.DecimalType(20, 10)),
    T.StructField("low_price", T.DecimalType(20, 10)), T.StructField("close_price", T.DecimalType(20, 10)),
    T.StructField("volume", T.DecimalType(38, 18))])
FACTS = T.StructType([
    T.StructField("symbol_id", T.LongType()), T.StructField("interval_id", T.LongType()),
    T.StructField("type_id", T.IntegerType()), T.StructField("type_name", T.StringType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("value", T.DoubleType())])


def landed_stream(spark: SparkSession, folder: str, table: str, schema, files_per_trigger: int | None = None):
    """A file stream over a Parquet table in ``folder``: a folder of part files, or one file."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = f"{folder.rstrip('/')}/{table}"
    if wh.is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", table).parquet(folder)


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All micro-batches written under ``path``; no rows before the first."""
    if not wh.is_folder(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).drop("batch_id")


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---- message dedup ---------------------------------------------------------------------------------

def dedup_messages(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the earliest-received message of every distinct payload text (ties: lowest msg_id); see ``first_messages``."""

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(msg.earliest(df.select(*FIRST), "payload"), out_path, batch_id)

    w = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


FIRST = ("msg_id", "received_at", "payload")


def first_messages(spark: SparkSession, path: str) -> DataFrame:
    """The messages that ``dedup_messages`` keeps, whatever order they landed in."""
    return msg.earliest(read_batches(spark, path, T.StructType([MESSAGES[c] for c in FIRST])), "payload")


def stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Raw candle messages with replays removed, maintained by a checkpointed stream."""
    inp = Inputs(spark, root)
    folder = inp.folder("stream_dedup")
    run_to_end(dedup_messages(landed_stream(spark, root, "kline_update.parquet", MESSAGES),
                              folder + "/kline_update_dedup", folder + "/_checkpoint"))
    return first_messages(spark, folder + "/kline_update_dedup")


# ---- live candles ----------------------------------------------------------------------------------

LIVE_VALUES = ("open_price", "high_price", "low_price", "close_price", "volume")


def live_candles(stream: DataFrame, symbols: DataFrame, intervals: DataFrame, out_path: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Current state of every candle key, kept in the streaming aggregation's state store.

    Each micro-batch emits the keys it changed (update mode); they are
    written as that batch's version, and readers take the newest version.
    """
    decoded = msg.decode_messages(msg.classify_messages(stream, symbols, intervals))
    order = ["received_at", "msg_id"]
    closed = F.min(F.when(F.col("closed"), F.struct(*order, *LIVE_VALUES)))
    open_ = F.max(F.when(~F.col("closed"), F.struct(*order, *LIVE_VALUES)))
    agg = decoded.groupBy("symbol_id", "interval_id", "open_time").agg(
        closed.alias("c"), open_.alias("o"), F.count(F.lit(1)).alias("updates"),
        F.max("received_at").alias("last_received_at"))

    def batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    w = (agg.writeStream.outputMode("update").foreachBatch(batch).option("checkpointLocation", checkpoint))
    return (w.trigger(availableNow=True) if available_now else w).start()


def live_candle_view(spark: SparkSession, out_path: str) -> DataFrame:
    versions = spark.read.parquet(out_path)
    latest = versions.groupBy("symbol_id", "interval_id", "open_time").agg(
        F.max_by(F.struct("c", "o", "updates", "last_received_at"), "batch_id").alias("v"))
    is_closed = F.col("v.c").isNotNull()
    pick = {c: F.when(is_closed, F.col(f"v.c.{c}")).otherwise(F.col(f"v.o.{c}")).alias(c) for c in LIVE_VALUES}
    return latest.select("symbol_id", "interval_id", "open_time", *pick.values(), is_closed.alias("closed"),
                         F.col("v.updates").alias("updates"), F.col("v.last_received_at").alias("last_received_at"))


def stream_live_candles(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    folder = inp.folder("stream_live_candles")
    run_to_end(live_candles(landed_stream(spark, root, "kline_update.parquet", MESSAGES), inp.market_symbol,
                            inp.bar_interval, folder + "/live_candles", folder + "/_checkpoint"))
    return live_candle_view(spark, folder + "/live_candles")


# ---- candle ingest ---------------------------------------------------------------------------------

def ingest_candles(stream: DataFrame, symbols: DataFrame, intervals: DataFrame, stored: DataFrame, store_path: str,
                   quarantine_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Validate messages, quarantine bad ones and append new closed candles; ``ingested_candles`` reads them."""
    spark = stream.sparkSession

    def batch(df: DataFrame, batch_id: int) -> None:
        c = msg.classify_messages(df, symbols, intervals).checkpoint(eager=True)
        wh.idempotent_append(spark, msg.quarantine_messages(c), quarantine_path, ["msg_id"], batch_id=batch_id)
        closed = msg.decode_messages(c).where("closed").select(*RECEIVED.fieldNames())
        write_batch(wh.new_rows(msg.earliest(closed, *wh.CANDLE_KEY), stored, wh.CANDLE_KEY, range_col="open_time"), store_path, batch_id)

    w = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


RECEIVED = T.StructType([MESSAGES["received_at"], MESSAGES["msg_id"], *CANDLES])


def ingested_candles(spark: SparkSession, path: str) -> DataFrame:
    """Each candle that the stream added, from its earliest-received closed message."""
    return msg.earliest(read_batches(spark, path, RECEIVED), *wh.CANDLE_KEY).select(*CANDLES.fieldNames())


def candle_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Closed candles the stream added to the candle store, each exactly once."""
    inp = Inputs(spark, root)
    folder = inp.folder("candle_stream_ingest")
    run_to_end(ingest_candles(landed_stream(spark, root, "kline_update.parquet", MESSAGES), inp.market_symbol,
                              inp.bar_interval, inp.kline_bar, folder + "/kline_appended",
                              folder + "/kline_quarantine", folder + "/_checkpoint"))
    return ingested_candles(spark, folder + "/kline_appended")


# ---- indicators ------------------------------------------------------------------------------------

STATE = T.StructType([T.StructField("state", T.StringType())])


def _advance_series(key, frames, state):
    import pandas as pd

    saved = state.get[0] if state.exists else None
    s = SeriesState(saved)
    out = s.advance(pd.concat(list(frames), ignore_index=True))  # a long series arrives in several frames, in any order
    state.update((s.dump(),))
    if not out.empty:
        out.insert(0, "interval_id", key[1])
        out.insert(0, "symbol_id", key[0])
        yield out


def stream_indicator_facts(candles: DataFrame, out_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Indicator rows appended as candles close, with per-series state in the state store."""
    out = candles.groupBy(*SERIES).applyInPandasWithState(
        _advance_series, FACTS, STATE, "append", "NoTimeout")
    w = out.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    return (w.trigger(availableNow=True) if available_now else w).start()


def indicator_view(spark: SparkSession, out_path: str, candles: DataFrame) -> DataFrame:
    """The stream's indicator rows; series that got a candle late are computed anew from ``candles``, their history."""
    facts = spark.read.schema(FACTS).parquet(out_path)
    late = facts.where(F.col("type_name") == LATE).select(*SERIES).distinct()
    kept = facts.where(F.col("type_name") != LATE).join(late, list(SERIES), "left_anti")
    redone = ind.indicator_facts(ind.indicator_frame(candles.join(late, list(SERIES), "left_semi")))
    return kept.select(*FACTS.fieldNames()).unionByName(redone)


def stream_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Indicators of the full candle history, produced by the stateful stream."""
    from tidemark.plans.warehouse import full_history_frame

    inp = Inputs(spark, root)
    folder = inp.folder("stream_indicators")
    landed = folder + "/candles"
    full_history_frame(inp).select(*CANDLES.fieldNames()).write.mode("overwrite").parquet(landed)
    src = spark.readStream.schema(CANDLES).parquet(landed)
    run_to_end(stream_indicator_facts(src, folder + "/fact_indicator", folder + "/_checkpoint"))
    return indicator_view(spark, folder + "/fact_indicator", spark.read.schema(CANDLES).parquet(landed))


# ---- sentiment -------------------------------------------------------------------------------------

def sentiment_stream(stream: DataFrame, inp: Inputs, folder: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Articles to weighted rows to windows; each micro-batch rewrites only the days it touched."""
    from tidemark.plans.news import WEIGHT_COLUMNS, rewrite_window_days

    spark = stream.sparkSession
    weighted_path, window_path = folder + "/news_sentiment_weighted_fact", folder + "/news_sentiment_agg_fact"

    def batch(df: DataFrame, batch_id: int) -> None:
        new_articles = wh.idempotent_append(spark, df, folder + "/news_fact", ["url"], ["crawled_at", "article_id"],
                                            batch_id=batch_id)
        mapping = nw.news_coin_map(new_articles, inp.market_symbol, inp.news_source)
        weighted = nw.sentiment_weight(mapping, new_articles, inp.news_tag).select(*WEIGHT_COLUMNS)
        fresh = wh.idempotent_append(spark, weighted, weighted_path, ["news_id", "symbol_id"], batch_id=batch_id)
        if fresh.isEmpty():
            return
        stored = spark.read.schema(weighted.schema).parquet(weighted_path)
        touched = fresh.select("symbol_id", nw.window_start("event_time").alias("window_start"))
        rewrite_window_days(spark, stored, touched, window_path)

    w = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def stream_sentiment(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.plans.news import WINDOW_COLUMNS

    inp = Inputs(spark, root)
    folder = inp.folder("stream_sentiment")
    schema = inp.news_article.schema
    run_to_end(sentiment_stream(landed_stream(spark, root, "news_article.parquet", schema), inp, folder,
                                folder + "/_checkpoint"))
    return spark.read.parquet(folder + "/news_sentiment_agg_fact").select(*WINDOW_COLUMNS)
