"""Candle jobs: building, resampling, shape and latest bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import candles as cd
from tidemark.plans.common import Inputs


def interval_seconds(inp: Inputs, name: str) -> int:
    rows = inp.bar_interval.where(F.col("interval_name") == name).select("seconds").collect()
    if not rows:
        raise ValueError(f"unknown interval {name!r}")
    return int(rows[0].seconds)


def candle_resample(spark: SparkSession, root: str, target: str = "4h") -> DataFrame:
    """15-minute stored candles rolled up into a coarser timeframe."""
    inp = Inputs(spark, root)
    return cd.candle_resample(inp.kline_bar.where(F.col("interval_id") == 1), interval_seconds(inp, target))


def candle_structure(spark: SparkSession, root: str) -> DataFrame:
    """Body, range and return of every stored candle."""
    return cd.candle_structure(Inputs(spark, root).kline_bar)


def latest_candles(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Newest n stored candles of every series."""
    return cd.latest_candles(Inputs(spark, root).kline_bar, n)
