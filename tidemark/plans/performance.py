"""Performance analytics and rule research over settled trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.columns import SERIES
from tidemark.operators import metrics as mt
from tidemark.operators import evidence
from tidemark.operators import performance as pf
from tidemark.plans.common import Inputs

TRADE = [*SERIES, "signal_id"]


def equity_curve(spark: SparkSession, root: str) -> DataFrame:
    return pf.equity_curve(Inputs(spark, root).trades).select(*TRADE, "seq", "pnl_pct", "equity")


def drawdown(spark: SparkSession, root: str) -> DataFrame:
    return pf.equity_curve(Inputs(spark, root).trades).select(*TRADE, "equity", "peak", "drawdown", "worst_drawdown")


def rolling_expectancy(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return pf.rolling(Inputs(spark, root).trades, n).select(*TRADE, "seq", "expectancy")


def rolling_winrate(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return pf.rolling(Inputs(spark, root).trades, n).select(*TRADE, "seq", "win_rate")


def winrate_stability(spark: SparkSession, root: str) -> DataFrame:
    return pf.winrate_stability(pf.rolling(Inputs(spark, root).trades))


def edge_degradation(spark: SparkSession, root: str) -> DataFrame:
    return pf.edge_degradation(pf.rolling(Inputs(spark, root).trades))


def strategy_summary(spark: SparkSession, root: str) -> DataFrame:
    return pf.strategy_summary(pf.equity_curve(Inputs(spark, root).trades))


def market_regime(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).wide.select(*SERIES, "close_time", pf.regime().alias("regime"))


def regime_radar(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return pf.regime_radar(inp.trade_signal, inp.wide_for(inp.trade_signal))


def regime_performance(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return pf.regime_performance(inp.trades, inp.wide_for(inp.trades))


def price_regression(spark: SparkSession, root: str) -> DataFrame:
    return pf.price_regression(Inputs(spark, root).kline_bar).select(*SERIES, "close_time", "slope", "fitted", "r2")


def regression_deviation(spark: SparkSession, root: str) -> DataFrame:
    return pf.regression_deviation(pf.price_regression(Inputs(spark, root).kline_bar))


def contribution(inp: Inputs) -> DataFrame:
    return pf.metric_contribution(inp.trades, inp.metric_value)


def metric_contribution(spark: SparkSession, root: str) -> DataFrame:
    return contribution(Inputs(spark, root))


def metric_significance(spark: SparkSession, root: str) -> DataFrame:
    return pf.metric_significance(contribution(Inputs(spark, root)))


def metric_reweight(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return pf.metric_reweight(mt.metric_catalog(inp.metric_rule), contribution(inp), inp.trades)


def win_probability(spark: SparkSession, root: str) -> DataFrame:
    """Chance of a win of each later signal, learned from the rules that fired on trades settled before."""
    inp = Inputs(spark, root)
    return evidence.win_probability(inp.trade_signal, inp.trades, inp.metric_value)


def metric_effect_interval(spark: SparkSession, root: str) -> DataFrame:
    """Each rule's effect on the win rate, with an interval that allows for trades overlapping in time."""
    inp = Inputs(spark, root)
    return evidence.metric_effect_interval(inp.trades, inp.metric_value)
