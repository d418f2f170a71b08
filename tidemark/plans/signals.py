"""Scoring and signal jobs over the stored rule values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import ablation
from tidemark.operators import signals as sg
from tidemark.plans.common import Inputs, read_back

BAR = list(sg.BAR)


def scores(inp: Inputs, by_category: bool = False) -> DataFrame:
    return sg.side_scores(inp.metric_value, inp.metric_rule, inp.rules, by_category)


def side_scores(spark: SparkSession, root: str) -> DataFrame:
    return scores(Inputs(spark, root)).select(*BAR, "buy_score", "sell_score", "max_score")


def edge_confidence(spark: SparkSession, root: str) -> DataFrame:
    return sg.edge_confidence(scores(Inputs(spark, root))).select(*BAR, "edge", "confidence")


def market_score(spark: SparkSession, root: str) -> DataFrame:
    return sg.market_score(scores(Inputs(spark, root), by_category=True))


def market_bias(spark: SparkSession, root: str) -> DataFrame:
    s = sg.edge_confidence(scores(Inputs(spark, root)))
    return s.select(*BAR, sg.market_bias(s).alias("market_bias"))


def _guard(spark: SparkSession, root: str, cond) -> DataFrame:
    s = sg.edge_confidence(scores(Inputs(spark, root)))
    return s.select(*BAR, cond.alias("blocked"))


def guard_conflict(spark: SparkSession, root: str) -> DataFrame:
    return _guard(spark, root, sg.guard_conflict())


def guard_weak_edge(spark: SparkSession, root: str) -> DataFrame:
    return _guard(spark, root, sg.guard_weak_edge())


def guard_confidence_band(spark: SparkSession, root: str) -> DataFrame:
    return _guard(spark, root, sg.guard_confidence_band())


def guard_no_trade(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).wide.select("symbol_id", "interval_id", "close_time",
                                           sg.guard_no_trade().alias("blocked"))


SIGNAL_COLUMNS = ["symbol_id", "interval_id", "signal_time", "signal_type", "guard_reason", "buy_score", "sell_score",
                  "entry_price", "take_profit_price", "stop_loss_price", "market_score", "market_bias", "status"]


def signal_generate(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """One signal per scored bar, written to the signal table.

    The table is partitioned by interval and each run replaces the interval
    partitions it produces (dynamic overwrite), so a rerun after a rule
    change leaves exactly one signal per bar, whatever its new type.
    """
    inp = Inputs(spark, root)
    out = sg.signal_generate(scores(inp), inp.wide_for(inp.metric_value))
    path = (folder or inp.folder("signal_generate")) + "/fact_prediction"
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    out.write.mode("overwrite").partitionBy("interval_id").parquet(path)
    return read_back(spark, path, out, SIGNAL_COLUMNS)


def adaptive_tp_sl(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return sg.adaptive_tp_sl(inp.trade_signal, inp.wide_for(inp.trade_signal))


def _with_sentiment(inp: Inputs, s: DataFrame, weight: float) -> DataFrame:
    from tidemark.plans.news import windows_frame
    from tidemark.operators.news import sentiment_asof

    sent = sentiment_asof(s.select(*BAR), windows_frame(inp), "calculating_at").select(*BAR, "sentiment")
    return sg.sentiment_adjusted(s, sent, weight)


def sentiment_adjusted_score(spark: SparkSession, root: str, weight: float = 1.0) -> DataFrame:
    """Technical side scores plus the latest finished sentiment window of the coin."""
    inp = Inputs(spark, root)
    return _with_sentiment(inp, scores(inp), weight)


def signal_ablation(spark: SparkSession, root: str, weight: float = 1.0) -> DataFrame:
    """Backtest of the signal engine whole, without each guard, and with news sentiment."""
    inp = Inputs(spark, root)
    s = scores(inp).checkpoint()
    trades = ablation.variant_trades(s, _with_sentiment(inp, s, weight), inp.wide_for(inp.metric_value))
    return ablation.signal_ablation(trades, inp.kline_bar)
