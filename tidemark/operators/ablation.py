"""What each guard and the news sentiment add to the signal engine.

Variants of the engine mostly agree, and a trade's levels depend on its candle
and side only.  So each different trade is settled once and knows the variants
that take it.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.config import DEFAULT
from tidemark.functions.columns import SERIES, side_sign
from tidemark.operators import signals as sg
from tidemark.operators.outcomes import trade_outcome

GUARDS = ("NO_TRADE", "CONFLICT", "WEAK_EDGE", "CONFIDENCE_BAND")
VARIANTS = ("FULL", *GUARDS, "SENTIMENT")
TIE = 1e-9


def variant_trades(scores: DataFrame, adjusted: DataFrame, wide: DataFrame, cfg=DEFAULT.signals) -> DataFrame:
    """Every different trade (series, time and side) with the variants that take it.

    ``scores`` has the technical side scores of each bar and ``adjusted`` those
    with news sentiment.  FULL keeps all guards, a variant named for a guard goes
    without it, and SENTIMENT uses the adjusted scores.  Values within 1e-9 of a
    limit, or of each other, count as equal.
    """
    buy, sell = F.col("buy_score"), F.col("sell_score")
    plain = sg.edge_confidence(scores).select(*sg.BAR, buy.cast("double").alias("buy_score"), sell.cast("double").alias("sell_score"), "confidence", F.explode(F.array(*map(F.lit, VARIANTS[:-1]))).alias("variant"))
    news = adjusted.select(*sg.BAR, F.col("adj_buy_score").alias("buy_score"), F.col("adj_sell_score").alias("sell_score"), F.col("adj_confidence").alias("confidence"), F.lit("SENTIMENT").alias("variant"))
    bar = wide.select(*SERIES, F.col("close_time").alias("calculating_at"), "close", "atr14", "bb_width").where("close is not null and atr14 is not null")  # others have no levels
    near = replace(cfg, conflict_min=cfg.conflict_min - TIE, min_edge=cfg.min_edge - TIE, confidence_low=cfg.confidence_low - TIE, confidence_high=cfg.confidence_high + TIE,
                   squeeze_width=cfg.squeeze_width - TIE)
    guards = zip(GUARDS, (sg.guard_no_trade(near), sg.guard_conflict(near), sg.guard_weak_edge(near), sg.guard_confidence_band(near)))
    blocked = reduce(lambda a, b: a | b, [(F.col("variant") != name) & guard for name, guard in guards])
    side = F.when(buy - sell > TIE, "BUY").when(sell - buy > TIE, "SELL")
    taken = plain.unionByName(news).withColumn("edge", F.abs(buy - sell)).join(bar, list(sg.BAR)).where(~blocked).withColumn("signal_type", side).where("signal_type is not null")
    trades = taken.groupBy(*SERIES, F.col("calculating_at").alias("signal_time"), "signal_type").agg(
        F.first("close").alias("entry_price"), F.first("atr14").alias("atr14"), F.collect_set("variant").alias("variants"))
    sign = side_sign("signal_type")
    return trades.withColumns({"take_profit_price": F.col("entry_price") + sign * cfg.take_profit_atr * F.col("atr14"),
                               "stop_loss_price": F.col("entry_price") - sign * cfg.stop_loss_atr * F.col("atr14")}).drop("atr14")


def signal_ablation(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """One row for each variant: its settled trades, and those it adds to FULL or loses from it."""
    trades = trades.checkpoint().withColumn("signal_id", F.monotonically_increasing_id()).checkpoint()  # ids must not change when a task runs again
    settled = trade_outcome(trades, bars).join(trades.select("signal_id", "variants"), "signal_id")
    each = settled.select("result_status", "pnl_pct", "variants", F.explode(F.array(*map(F.lit, VARIANTS))).alias("variant"))
    own, full = F.array_contains("variants", F.col("variant")), F.array_contains("variants", "FULL")
    pnl = F.col("pnl_pct")
    found = each.groupBy("variant").agg(
        F.count_if(own).alias("trades"), F.avg(F.when(own, (F.col("result_status") == "WIN").cast("double"))).alias("win_rate"), F.avg(F.when(own, pnl)).alias("expectancy"),
        F.sum(F.when(own, pnl)).alias("total_pnl"), F.count_if(own & ~full).alias("added_trades"), F.avg(F.when(own & ~full, pnl)).alias("added_expectancy"),
        F.count_if(full & ~own).alias("lost_trades"), F.avg(F.when(full & ~own, pnl)).alias("lost_expectancy"))
    names = bars.sparkSession.createDataFrame([(v,) for v in VARIANTS], "variant string")
    return names.join(found, "variant", "left").fillna(0, ["trades", "total_pnl", "added_trades", "lost_trades"])
