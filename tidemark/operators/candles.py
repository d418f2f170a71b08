"""Candle construction, resampling, shape features and latest-bar lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import add_seconds, floor_time, series_window

def candle_build(ticks: DataFrame, seconds: int = 7200) -> DataFrame:
    """OHLCV candles from ticks (symbol, ts, tick_id, price, quantity).

    Open and close are the first and last tick under (ts, tick_id); every
    aggregate is partial, so a hot symbol is combined map-side before the
    shuffle on (symbol, bucket).
    """
    order = F.struct("ts", "tick_id")
    return (ticks.withColumn("open_time", floor_time("ts", seconds))
            .groupBy("symbol", "open_time").agg(
                F.min_by("price", order).alias("open"), F.max("price").alias("high"),
                F.min("price").alias("low"), F.max_by("price", order).alias("close"),
                F.sum("quantity").alias("volume"), F.count(F.lit(1)).alias("ticks")))


def candle_resample(bars: DataFrame, seconds: int) -> DataFrame:
    """Coarser candles from finer ones; open/close by time, exact volume sum."""
    b = bars.withColumn("bucket", floor_time("open_time", seconds))
    return (b.groupBy("symbol_id", "bucket").agg(
        F.min_by("open_price", "open_time").alias("open_price"),
        F.max("high_price").alias("high_price"), F.min("low_price").alias("low_price"),
        F.max_by("close_price", "open_time").alias("close_price"),
        F.sum("volume").cast("decimal(38,18)").alias("volume"),
        F.count(F.lit(1)).cast("int").alias("bar_count"))
        .select("symbol_id", F.col("bucket").alias("open_time"),
                add_seconds("bucket", seconds).alias("close_time"), "open_price", "high_price",
                "low_price", "close_price", "volume", "bar_count"))


def candle_structure(bars: DataFrame) -> DataFrame:
    """Body, range, body share of the range and percentage return per bar."""
    o, h, l, c = (F.col(x).cast("double") for x in ("open_price", "high_price", "low_price", "close_price"))
    prev = F.lag(c).over(series_window())
    body = c - o
    rng = h - l
    return bars.select("symbol_id", "interval_id", "open_time", body.alias("body"), rng.alias("bar_range"),
                       F.when(rng != 0, body / rng).alias("body_ratio"),
                       ((c / prev - F.lit(1.0)) * F.lit(100.0)).alias("return_pct"))


def latest_candles(bars: DataFrame, n: int = 20) -> DataFrame:
    """Newest ``n`` bars of every series; Spark limits each group before the shuffle."""
    w = Window.partitionBy("symbol_id", "interval_id").orderBy(F.col("open_time").desc())
    return (bars.select("symbol_id", "interval_id", "open_time", "close_time", "close_price", "volume",
                        F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= n))


def stream_candle_build(ticks: DataFrame, seconds: int = 7200, delay: str = "10 minutes") -> DataFrame:
    """Tumbling-window OHLCV candles of a tick stream, emitted once a window closes.

    The watermark on tick time bounds the state: a window is finalised and
    appended when the watermark passes its end, and ticks later than
    ``delay`` are dropped from the stream (a batch rebuild from the landed
    ticks repairs them).  Open and close are the first and last tick under
    (ts, tick_id), as in ``candle_build``.
    """
    order = F.struct("ts", "tick_id")
    window = F.window("ts", f"{int(seconds)} seconds")
    return (ticks.withWatermark("ts", delay).groupBy("symbol", window.alias("w")).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.sum("quantity").alias("volume"),
        F.count(F.lit(1)).alias("ticks"))
        .select("symbol", F.col("w.start").alias("open_time"), "open", "high", "low", "close", "volume", "ticks"))
