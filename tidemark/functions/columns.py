"""Small JVM-side column helpers: time buckets, sides, safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

SERIES = ("symbol_id", "interval_id")


def series_window(order: str = "open_time"):
    """Window over one candle series, oldest bar first."""
    return Window.partitionBy(*SERIES).orderBy(order)


def floor_time(ts, seconds) -> Column:
    """Timestamp floored to a multiple of ``seconds`` counted from the epoch (zone-free)."""
    secs = F.unix_micros(_col(ts))
    step = _micros(seconds)
    return F.timestamp_micros(secs - F.pmod(secs, step))


def add_seconds(ts, seconds) -> Column:
    return F.timestamp_micros(F.unix_micros(_col(ts)) + _micros(seconds))


def _micros(seconds) -> Column:
    if isinstance(seconds, Column):
        return seconds.cast("long") * F.lit(1_000_000).cast("long")
    return F.lit(int(seconds) * 1_000_000).cast("long")


def utc_day(ts) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def side_sign(side) -> Column:
    """1 for BUY, -1 for SELL, null otherwise."""
    c = _col(side)
    return F.when(c == "BUY", F.lit(1.0)).when(c == "SELL", F.lit(-1.0))


def clamp(c, low: float, high: float) -> Column:
    """Clamp that keeps NULL as NULL (greatest/least skip nulls)."""
    x = _col(c)
    return F.when(x.isNull(), F.lit(None)).otherwise(F.least(F.greatest(x, F.lit(low)), F.lit(high)))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
