"""Stored warehouse tables, read from Parquet by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "market_symbol", "bar_interval", "kline_bar", "kline_update", "metric_rule",
    "metric_value", "trade_signal", "trade_result", "news_article", "news_tag",
    "news_source", "sentiment_lexicon", "events", "pages",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def candles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "kline_bar")


def warehouse_scan(spark: SparkSession, root: str, symbols=None, interval: str = "2h",
                   start=None, end=None) -> DataFrame:
    """Stored candles of chosen symbol names, one interval name and a time range.

    The few requested names are resolved to ids against the small dimensions
    first, so the candle scan receives literal id and time predicates that
    Parquet statistics (or a partitioned layout) can prune on.
    """
    sym = read_table(spark, root, "market_symbol")
    if symbols is None:
        chosen = sym.where(F.col("symbol_id").isin(1, 2))
    else:
        chosen = sym.where(F.col("symbol_name").isin(list(symbols)))
    names = {r.symbol_id: r.symbol_name for r in chosen.select("symbol_id", "symbol_name").collect()}
    interval_ids = [r.interval_id for r in read_table(spark, root, "bar_interval")
                    .where(F.col("interval_name") == interval).select("interval_id").collect()]
    bars = candles(spark, root).where(F.col("symbol_id").isin(list(names)) &
                                      F.col("interval_id").isin(interval_ids))
    if start is not None:
        bars = bars.where(F.col("open_time") >= F.lit(start).cast("timestamp"))
    if end is not None:
        bars = bars.where(F.col("open_time") < F.lit(end).cast("timestamp"))
    name_map = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))]) if names else None
    symbol_name = F.try_element_at(name_map, F.col("symbol_id")) if name_map is not None else F.lit(None).cast("string")
    return bars.select(
        "kline_id", symbol_name.alias("symbol_name"), "symbol_id", "interval_id", "open_time",
        "close_time", "open_price", "high_price", "low_price", "close_price", "volume",
    )
