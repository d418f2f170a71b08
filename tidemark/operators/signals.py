"""Side scores, guards and signals from stored rule values.

Scores are exact decimal sums of value * weight.  The catalog's per-series
maximum is a literal expression built from the collected rules, so no bar is
joined against the catalog for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.config import CATEGORIES, DEFAULT, SIDES
from tidemark.functions.columns import side_sign
from tidemark.operators.metrics import Rule, active_rules

BAR = ("symbol_id", "interval_id", "calculating_at")
SCORE = "decimal(25,6)"


def max_score_expr(rules: list[Rule]) -> Column:
    """Larger side total of positive weights over the rules that apply to the row's series."""
    totals = []
    for side in SIDES:
        parts = [F.when(r.applies(), F.lit(r.weight).cast(SCORE)).otherwise(F.lit(0).cast(SCORE))
                 for r in rules if r.side == side and r.weight is not None and r.weight > 0]
        total = F.lit(0).cast(SCORE)
        for p in parts:
            total = total + p
        totals.append(total.cast(SCORE))
    return F.greatest(*totals).cast(SCORE)


def side_scores(values: DataFrame, rules_df: DataFrame, rules: list[Rule], by_category: bool = False) -> DataFrame:
    """buy_score, sell_score and max_score per stored bar (active rules only).

    The active catalog is tiny and broadcast; rows of inactive rules still
    define bars but add nothing.
    """
    cat = F.broadcast(active_rules(rules_df).select("metric_id", "side", "category", "metric_weight"))
    contrib = (F.col("metric_value") * F.col("metric_weight"))
    aggs = [F.coalesce(F.sum(F.when(F.col("side") == s, contrib)), F.lit(0)).cast(SCORE).alias(f"{s.lower()}_score")
            for s in SIDES]
    if by_category:
        aggs += [F.coalesce(F.sum(F.when((F.col("side") == s) & (F.col("category") == c), contrib)), F.lit(0))
                 .cast("double").alias(f"_{s.lower()}_{c.lower()}") for s in SIDES for c in CATEGORIES]
    scored = values.join(cat, "metric_id", "left").groupBy(*BAR).agg(*aggs)
    return scored.withColumn("max_score", max_score_expr(rules))


def edge_confidence(scores: DataFrame) -> DataFrame:
    b, s, m = (F.col(c).cast("double") for c in ("buy_score", "sell_score", "max_score"))
    exact = F.abs(F.col("buy_score").cast(SCORE) - F.col("sell_score").cast(SCORE))  # 2.05 - 1.05 is 1, not just below
    return scores.withColumn("edge", exact.cast("double")).withColumn(
        "confidence", F.when(m != 0, F.greatest(b, s) / m))


def market_bias(scores: DataFrame, cfg=DEFAULT.signals) -> Column:
    b, s = F.col("buy_score"), F.col("sell_score")
    strong = F.col("edge") >= F.lit(cfg.min_edge)
    return F.when(strong & (b > s), "BULLISH").when(strong & (s > b), "BEARISH").otherwise("SIDEWAY")


def market_score(scores: DataFrame) -> DataFrame:
    """Category sums of the stronger side (BUY on a tie) and their ratio to the maximum."""
    buy_side = F.col("buy_score") >= F.col("sell_score")
    cols = {c.lower(): F.when(buy_side, F.col(f"_buy_{c.lower()}")).otherwise(F.col(f"_sell_{c.lower()}"))
            for c in CATEGORIES}
    total = cols["trend"] + cols["momentum"] + cols["volume"] + cols["volatility"]
    m = F.col("max_score").cast("double")
    return scores.select(*BAR, F.when(buy_side, "BUY").otherwise("SELL").alias("side"),
                         *[v.alias(k) for k, v in cols.items()], total.alias("market_score"),
                         F.when(m != 0, total / m).alias("market_ratio"))


def guard_conflict(cfg=DEFAULT.signals) -> Column:
    return (F.col("buy_score") >= F.lit(cfg.conflict_min)) & (F.col("sell_score") >= F.lit(cfg.conflict_min))


def guard_weak_edge(cfg=DEFAULT.signals) -> Column:
    return F.col("edge") < F.lit(cfg.min_edge)


def guard_confidence_band(cfg=DEFAULT.signals) -> Column:
    c = F.col("confidence")
    return F.coalesce((c < F.lit(cfg.confidence_low)) | (c > F.lit(cfg.confidence_high)), F.lit(True))


def guard_no_trade(cfg=DEFAULT.signals) -> Column:
    """Warm-up (no ATR or band width) or a volatility squeeze."""
    w = F.col("bb_width")
    return F.col("atr14").isNull() | w.isNull() | (w < F.lit(cfg.squeeze_width))


def signal_generate(scores: DataFrame, wide: DataFrame, cfg=DEFAULT.signals, keep=()) -> DataFrame:
    """One deterministic signal per scored bar; the first matching guard forces SIDEWAY.

    ``keep`` names extra columns of ``scores`` carried to the output (for
    example a fold or weighting label when several score sets are stacked).
    """
    bar = wide.select("symbol_id", "interval_id", F.col("close_time").alias("calculating_at"), "close", "atr14",
                      "bb_width")
    f = edge_confidence(scores).join(bar, list(BAR), "left")
    reason = (F.when(guard_no_trade(cfg), "NO_TRADE").when(guard_conflict(cfg), "CONFLICT")
              .when(guard_weak_edge(cfg), "WEAK_EDGE").when(guard_confidence_band(cfg), "CONFIDENCE_BAND"))
    b, s = F.col("buy_score"), F.col("sell_score")
    side = F.when(reason.isNotNull(), "SIDEWAY").when(b > s, "BUY").otherwise("SELL")
    f = f.withColumn("guard_reason", reason).withColumn("signal_type", side)
    sign = side_sign("signal_type")
    entry = F.when(sign.isNotNull(), F.col("close"))
    return f.select(
        *keep, "symbol_id", "interval_id", F.col("calculating_at").alias("signal_time"), "signal_type", "guard_reason",
        b.cast("double").alias("buy_score"), s.cast("double").alias("sell_score"), entry.alias("entry_price"),
        (entry + sign * F.lit(cfg.take_profit_atr) * F.col("atr14")).alias("take_profit_price"),
        (entry - sign * F.lit(cfg.stop_loss_atr) * F.col("atr14")).alias("stop_loss_price"),
        F.greatest(b, s).cast("double").alias("market_score"), market_bias(f, cfg).alias("market_bias"),
        F.when(sign.isNotNull(), "PENDING").otherwise("EXPIRED").alias("status"))


def adaptive_tp_sl(signals: DataFrame, wide: DataFrame, cfg=DEFAULT.signals) -> DataFrame:
    """Take-profit and stop-loss of stored signals from ATR at signal time."""
    sig = signals.where(F.col("signal_type").isin(*SIDES) & F.col("entry_price").isNotNull())
    bar = wide.select("symbol_id", "interval_id", F.col("close_time").alias("signal_time"), "atr14")
    sign = side_sign("signal_type")
    j = sig.join(bar, ["symbol_id", "interval_id", "signal_time"], "left")
    return j.select("signal_id", "atr14",
                    (F.col("entry_price") + sign * F.lit(cfg.take_profit_atr) * F.col("atr14")).alias("take_profit_price"),
                    (F.col("entry_price") - sign * F.lit(cfg.stop_loss_atr) * F.col("atr14")).alias("stop_loss_price"))


def sentiment_adjusted(scores: DataFrame, sentiment: DataFrame, weight: float = 1.0) -> DataFrame:
    """Technical scores plus a news term on the side the sentiment points to."""
    j = scores.join(sentiment, list(BAR), "left")
    sent = F.col("sentiment")
    b, s, m = (F.col(c).cast("double") for c in ("buy_score", "sell_score", "max_score"))
    adj_b = b + F.when(sent > 0, F.lit(weight) * sent).otherwise(F.lit(0.0))
    adj_s = s + F.when(sent < 0, F.lit(weight) * F.abs(sent)).otherwise(F.lit(0.0))
    adj_m = m + F.lit(weight)
    return j.select(*BAR, sent.alias("sentiment"), adj_b.alias("adj_buy_score"), adj_s.alias("adj_sell_score"),
                    F.when(adj_m != 0, F.greatest(adj_b, adj_s) / adj_m).alias("adj_confidence"))
