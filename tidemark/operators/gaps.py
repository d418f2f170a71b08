"""Missing candles: where a series has holes, and which of them finer candles can fill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import SERIES, add_seconds, series_window

FINEST_SECONDS = 900
VALUES = ("open_price", "high_price", "low_price", "close_price", "volume")


def missing_candles(bars: DataFrame, intervals: DataFrame) -> DataFrame:
    """Expected open times without a candle: every multiple of the interval between a series' first and last candle.

    Only holes are expanded, each from one candle to the next, so a long series
    without holes costs one pass.
    """
    steps = F.broadcast(intervals.select("interval_id", F.col("seconds").cast("long").alias("seconds")))
    t, s = F.unix_micros("open_time"), F.col("seconds") * 1_000_000
    held = bars.select(*SERIES, "open_time", F.lead("open_time").over(series_window()).alias("_next")).join(steps, "interval_id")
    after, before = t - F.pmod(t, s) + s, F.unix_micros("_next") - 1
    last = before - F.pmod(before, s)
    hole = held.where(F.col("_next").isNotNull()).select(*SERIES, "seconds", after.alias("_a"), last.alias("_b"), s.alias("_s")).where("_a <= _b")
    return hole.select(*SERIES, "seconds", F.explode(F.transform(F.sequence("_a", "_b", "_s"), F.timestamp_micros)).alias("open_time"))


def repaired_candles(bars: DataFrame, intervals: DataFrame) -> DataFrame:
    """Every missing candle: REBUILT with values if its symbol has all 15-minute candles inside it, else MISSING without."""
    gaps = missing_candles(bars, intervals)
    parts = gaps.where(F.col("seconds") > FINEST_SECONDS).select(
        *SERIES, F.col("open_time").alias("_gap"), "seconds",
        F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("seconds") - 1, F.lit(FINEST_SECONDS).cast("long")), lambda k: add_seconds("open_time", k))).alias("open_time"))
    finest = intervals.where(F.col("seconds") == FINEST_SECONDS).select("interval_id")
    fine = bars.join(F.broadcast(finest), "interval_id", "left_semi").select("symbol_id", "open_time", *VALUES)
    built = (parts.join(fine, ["symbol_id", "open_time"]).groupBy(*SERIES, "_gap", "seconds").agg(
        F.min_by("open_price", "open_time").alias("open_price"), F.max("high_price").alias("high_price"), F.min("low_price").alias("low_price"),
        F.max_by("close_price", "open_time").alias("close_price"), F.sum("volume").cast("decimal(38,18)").alias("volume"),
        F.count_distinct("open_time").alias("_n"))
        .where(F.col("_n") * FINEST_SECONDS == F.col("seconds")).withColumnRenamed("_gap", "open_time").drop("_n", "seconds"))
    out = gaps.join(built, [*SERIES, "open_time"], "left")
    return out.select(*SERIES, "open_time", F.when(F.col("close_price").isNull(), "MISSING").otherwise("REBUILT").alias("status"), *VALUES,
                      add_seconds("open_time", F.col("seconds")).alias("close_time"))
