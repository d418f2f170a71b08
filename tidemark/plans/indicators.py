"""Indicator jobs over the stored candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.columns import SERIES
from tidemark.operators import indicators as ind
from tidemark.operators import warehouse as wh
from tidemark.plans.common import Inputs, read_back
from tidemark.plans.warehouse import closed_stream_candles, full_history_frame

KEY = ["symbol_id", "interval_id", "close_time"]
FACT_COLUMNS = ["symbol_id", "interval_id", "type_id", "type_name", "timestamp", "value"]


def _only(spark: SparkSession, root: str, *cols) -> DataFrame:
    return ind.recursive_indicators(Inputs(spark, root).kline_bar, *cols)


def indicator_sma(spark: SparkSession, root: str) -> DataFrame:
    return ind.sma(Inputs(spark, root).kline_bar, 14)


def indicator_ema(spark: SparkSession, root: str) -> DataFrame:
    return _only(spark, root, "ema9", "ema20", "ema21", "ema50", "ema200")


def indicator_rsi(spark: SparkSession, root: str) -> DataFrame:
    return _only(spark, root, "rsi14")


def indicator_macd(spark: SparkSession, root: str) -> DataFrame:
    return _only(spark, root, "macd", "macd_signal", "macd_hist")


def indicator_stoch_rsi(spark: SparkSession, root: str) -> DataFrame:
    return _only(spark, root, "stoch_rsi")


def indicator_atr(spark: SparkSession, root: str) -> DataFrame:
    return _only(spark, root, "atr14")


def indicator_bollinger(spark: SparkSession, root: str) -> DataFrame:
    return ind.bollinger(Inputs(spark, root).kline_bar)


def indicator_directional(spark: SparkSession, root: str) -> DataFrame:
    return _only(spark, root, "plus_di14", "minus_di14", "adx14")


def indicator_obv(spark: SparkSession, root: str) -> DataFrame:
    return ind.obv(Inputs(spark, root).kline_bar)


def indicator_features(spark: SparkSession, root: str) -> DataFrame:
    """Each stored candle beside all of its indicators."""
    return Inputs(spark, root).wide.drop("open_time")


def write_facts(facts: DataFrame, path: str) -> None:
    """Indicator table partitioned by series, so a series can be replaced alone."""
    with wh.files_open_together(facts.sparkSession):
        facts.write.mode("overwrite").partitionBy("interval_id", "symbol_id").parquet(path)


def indicator_facts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """All 20 indicator types of every stored candle, written as the indicator table.

    Each series is its own partition and the write replaces whole
    partitions, so a rerun replaces rows instead of duplicating them.
    """
    inp = Inputs(spark, root)
    facts = ind.indicator_facts(inp.wide)
    path = (folder or inp.folder("indicator_facts")) + "/fact_indicator"
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    write_facts(facts, path)
    return read_back(spark, path, facts, FACT_COLUMNS)


def indicator_recompute(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Indicators of the series whose candles changed, over their whole history.

    Only the changed series reach the kernel (a semi-join before the
    shuffle), and the write replaces just those series' partitions.
    """
    inp = Inputs(spark, root)
    changed = closed_stream_candles(inp).select(*SERIES).distinct()
    history = full_history_frame(inp).join(changed, list(SERIES), "left_semi")
    facts = ind.indicator_facts(ind.indicator_frame(history))
    path = (folder or inp.folder("indicator_recompute")) + "/fact_indicator"
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    write_facts(facts, path)
    written = spark.read.schema(facts.schema).parquet(path).join(changed, list(SERIES), "left_semi")
    return written.select(*FACT_COLUMNS)


def ema_overlap_chunks(spark: SparkSession, root: str) -> DataFrame:
    """EMA200 computed as independent warmed-up chunks of each series."""
    return ind.ema_overlap_chunks(Inputs(spark, root).kline_bar)
