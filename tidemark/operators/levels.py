"""Search for take-profit and stop-loss distances over shared price paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import DEFAULT
from tidemark.functions.columns import side_sign
from tidemark.operators.outcomes import lookahead_join, trade_pnl_expr

TP_MULTIPLES, SL_MULTIPLES = (1.0, 1.5, 2.0, 2.5, 3.0), (1.0, 1.5, 2.0)
TIE = 1e-9


def level_outcomes(signals: DataFrame, bars: DataFrame, tp=TP_MULTIPLES, sl=SL_MULTIPLES, horizon: int = DEFAULT.analytics.horizon) -> DataFrame:
    """Outcome of each signal under each pair of ATR multiples.

    ``signals`` has signal_id, symbol_id, interval_id, signal_time, signal_type,
    entry_price and atr14.  A signal's path, at most ``horizon`` bars, is gathered
    once as an array; all pairs are then judged on that array.
    """
    paths = lookahead_join(signals, bars, horizon).groupBy("signal_id").agg(F.sort_array(F.collect_list(F.struct("step", "high", "low", "close", "close_time"))).alias("path"))
    pairs = F.array(*[F.struct(F.lit(a).alias("tp_multiple"), F.lit(b).alias("sl_multiple")) for a in tp for b in sl])
    sign = side_sign("signal_type")
    each = signals.join(paths, "signal_id").select("*", F.inline(pairs)).withColumns({
        "profit": F.col("entry_price") + sign * F.col("tp_multiple") * F.col("atr14"),
        "loss": F.col("entry_price") - sign * F.col("sl_multiple") * F.col("atr14")})
    buy = F.col("signal_type") == "BUY"

    def wins(bar):
        return F.when(buy, bar["high"] >= F.col("profit")).otherwise(bar["low"] <= F.col("profit"))

    def loses(bar):
        return F.when(buy, bar["low"] <= F.col("loss")).otherwise(bar["high"] >= F.col("loss"))

    each = each.withColumn("hit", F.get(F.filter("path", lambda bar: wins(bar) | loses(bar)), F.lit(0)))
    lost = loses(F.col("hit"))
    status = F.when(F.col("hit").isNull(), F.when(F.size("path") >= horizon, "EXPIRED")).when(lost, "LOSS").otherwise("WIN")
    end = F.element_at("path", -1)
    exit_price = F.when(F.col("hit").isNull(), end["close"]).when(lost, F.col("loss")).otherwise(F.col("profit"))
    settled = each.select("signal_id", "signal_time", "signal_type", "entry_price", "tp_multiple", "sl_multiple", status.alias("result_status"),
                          exit_price.alias("exit_price"), F.coalesce("hit.close_time", end["close_time"]).alias("confirmed_at")).where("result_status is not null")
    return settled.withColumn("pnl_pct", trade_pnl_expr("signal_type", "exit_price", "entry_price"))


def level_search(signals: DataFrame, bars: DataFrame, tp=TP_MULTIPLES, sl=SL_MULTIPLES) -> DataFrame:
    """One row for each pair of multiples: results before and after the middle of the signals' time span.

    The pair with the highest expectancy before it is chosen; differences below
    1e-9 are ties, which go to the lower take-profit, then the lower stop-loss.
    """
    spark = signals.sparkSession
    pairs = spark.createDataFrame([(a, b) for a in tp for b in sl], "tp_multiple double, sl_multiple double")
    middle = signals.agg(((F.unix_micros(F.min("signal_time")) + F.unix_micros(F.max("signal_time"))) / 2).alias("m")).scalar()
    train, test = F.unix_micros("confirmed_at") < middle, F.unix_micros("signal_time") >= middle
    won = (F.col("result_status") == "WIN").cast("double")
    found = level_outcomes(signals, bars, tp, sl).groupBy("tp_multiple", "sl_multiple").agg(*[
        f.alias(f"{name}_{what}") for name, part in (("train", train), ("test", test))
        for what, f in (("trades", F.count_if(part)), ("win_rate", F.avg(F.when(part, won))), ("expectancy", F.avg(F.when(part, F.col("pnl_pct")))))])
    out = pairs.join(found, ["tp_multiple", "sl_multiple"], "left").fillna(0, ["train_trades", "test_trades"])
    best = F.max("train_expectancy").over(Window.partitionBy())  # of the few pairs
    able = F.coalesce(F.col("train_expectancy") > best - TIE, F.lit(False))
    first = F.min(F.when(able, F.struct("tp_multiple", "sl_multiple"))).over(Window.partitionBy())
    chosen = F.coalesce(F.struct("tp_multiple", "sl_multiple") == first, F.lit(False))
    return out.withColumn("able", able).select("tp_multiple", "sl_multiple", *[f"{n}_{w}" for n in ("train", "test") for w in ("trades", "win_rate", "expectancy")],
                                               chosen.alias("chosen"))
