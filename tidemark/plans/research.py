"""Whole-pipeline runs: the scheduled strategy run and walk-forward re-weighting research."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT, SIDES
from tidemark.functions.columns import SERIES
from tidemark.operators import indicators as ind
from tidemark.operators import metrics as mt
from tidemark.operators import outcomes as oc
from tidemark.operators import patterns as pt
from tidemark.operators import performance as pf
from tidemark.operators import signals as sg
from tidemark.operators import warehouse as wh
from tidemark.plans.common import Inputs
from tidemark.plans.indicators import write_facts
from tidemark.plans.warehouse import full_history_frame

SCORE = sg.SCORE


def scheduled_strategy_run(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """One run over every coin: indicators, rules, signals, settlement and mined patterns.

    The run works on the full candle history (stored bars plus closed
    candles only the stream carries).  The candles and their indicator frame
    feed several stages, so each is checkpointed once into the shared folder.
    Each stage writes its table into the run folder, and later stages read what
    it wrote; signals get key-derived ids so a rerun
    reproduces them, and results are replaced with their signals.  Returns one
    summary row per series.
    """
    inp = Inputs(spark, root)
    folder = folder or inp.folder("strategy_run")
    candles = full_history_frame(inp).checkpoint()
    wide = ind.indicator_frame(candles).checkpoint(eager=True)
    write_facts(ind.indicator_facts(wide), folder + "/fact_indicator")

    values = mt.evaluate_rules(wide, inp.rules)
    with wh.files_open_together(spark):
        values.write.mode("overwrite").partitionBy("interval_id", "symbol_id").parquet(folder + "/fact_metric_value")
    values = spark.read.schema(values.schema).parquet(folder + "/fact_metric_value")

    scores = sg.side_scores(values, inp.metric_rule, inp.rules)
    signals = sg.signal_generate(scores, wide).withColumn(
        "signal_id", wh.fact_key("symbol_id", "interval_id", "signal_time"))
    signals.write.mode("overwrite").partitionBy("interval_id").parquet(folder + "/fact_prediction")
    signals = spark.read.schema(signals.schema).parquet(folder + "/fact_prediction")

    outcomes = oc.trade_outcome(signals, candles)
    new_results = outcomes.select("signal_id", "result_status", "exit_price", "pnl_pct", "confirmed_at", "bars_used")
    new_results.write.mode("overwrite").parquet(folder + "/fact_prediction_result")
    new_results = spark.read.schema(new_results.schema).parquet(folder + "/fact_prediction_result")
    _, stored_new = oc.prediction_settle(inp.trade_signal, inp.trade_result, candles)
    settled_stored = wh.idempotent_append(
        spark, stored_new.select("signal_id", "result_status", "exit_price", "pnl_pct", "confirmed_at", "bars_used"),
        folder + "/trade_result_new", ["signal_id"])

    trades = (new_results.join(signals.select("signal_id", *SERIES, "signal_time"), "signal_id")
              .withColumn("is_win", (F.col("result_status") == "WIN").cast("int")))
    wins = pt.trade_baskets(trades, values, inp.metric_rule).where("is_win = 1")
    pt.frequent_itemsets(wins).write.mode("overwrite").parquet(folder + "/fp_growth_win_patterns")

    per_signal = signals.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("bars_scored"),
        F.count_if(F.col("signal_type") == "BUY").alias("buy_signals"),
        F.count_if(F.col("signal_type") == "SELL").alias("sell_signals"),
        F.count_if(F.col("signal_type") == "SIDEWAY").alias("sideway_signals"))
    per_outcome = trades.groupBy(*SERIES).agg(
        F.count_if(F.col("result_status") == "WIN").alias("wins"),
        F.count_if(F.col("result_status") == "LOSS").alias("losses"),
        F.count_if(F.col("result_status") == "EXPIRED").alias("expired"),
        F.sum("pnl_pct").alias("total_pnl"))
    stored = (settled_stored.join(inp.trade_signal.select("signal_id", *SERIES), "signal_id")
              .groupBy(*SERIES).agg(F.count(F.lit(1)).alias("stored_settled")))
    out = per_signal.join(per_outcome, list(SERIES), "left").join(stored, list(SERIES), "left")
    zero = F.lit(0).cast("long")
    return out.select(*SERIES, "bars_scored", "buy_signals", "sell_signals", "sideway_signals",
                      F.coalesce("wins", zero).alias("wins"), F.coalesce("losses", zero).alias("losses"),
                      F.coalesce("expired", zero).alias("expired"),
                      (F.col("buy_signals") + F.col("sell_signals") - F.coalesce("wins", zero)
                       - F.coalesce("losses", zero) - F.coalesce("expired", zero)).alias("pending"),
                      "total_pnl", F.coalesce("stored_settled", zero).alias("stored_settled"))


def fold_weights(trades_train: DataFrame, values: DataFrame, rules: list[mt.Rule],
                 prior: float = DEFAULT.analytics.reweight_prior) -> DataFrame:
    """Proposed weight of every active rule per fold, one column per rule (``w_<metric_id>``).

    Rules without training evidence keep their catalog weight.  The result has
    one row per fold, so joining it to bars is an equi-join on a tiny table.
    """
    v = values.select(*SERIES, F.col("calculating_at").alias("signal_time"), "metric_id", "metric_value")
    j = trades_train.select("fold", *SERIES, "signal_time", "is_win").join(v, [*SERIES, "signal_time"])
    base = trades_train.groupBy("fold").agg(F.avg(F.col("is_win").cast("double")).alias("base"))
    on = F.col("metric_value") == 1
    ev = (j.groupBy("fold", "metric_id").agg(F.count_if(on).alias("n"),
                                             F.sum(F.when(on, F.col("is_win")).otherwise(0)).alias("w"))
          .join(base, "fold"))
    lift = F.when((F.col("n") > 0) & (F.col("base") != 0), (F.col("w") / F.col("n")) / F.col("base"))
    weights = F.create_map(*[x for r in rules for x in (F.lit(r.metric_id), F.lit(float(r.weight)))])
    cat = F.try_element_at(weights, F.col("metric_id"))
    proposed = F.when(lift.isNull(), cat).otherwise(cat * (F.lit(1.0) + (lift - 1) * F.col("n") / (F.col("n") + prior)))
    ids = [r.metric_id for r in rules]
    wide = (ev.where(F.col("metric_id").isin(ids)).withColumn("p", proposed)
            .groupBy("fold").pivot("metric_id", ids).agg(F.first("p")))
    return wide.select("fold", *[F.coalesce(F.col(f"`{i}`"), F.lit(float(r.weight))).alias(f"w_{i}")
                                 for i, r in zip(ids, rules)])


def reweight_validation(spark: SparkSession, root: str) -> DataFrame:
    """Walk-forward research: does re-weighting rules on each training fold help out of sample?

    For every fold, rule weights are re-estimated from trades confirmed in the
    training window (shrunk toward the catalog weight), the stored rule values
    of the test window are re-scored and re-signalled under both the catalog
    and the fold's weights, and each variant's signals are labelled against
    later candles.  One row per fold compares the two variants.
    """
    inp = Inputs(spark, root)
    rules = inp.rules
    folds, trains, _ = pf.walk_forward(inp.trades)
    weights = fold_weights(trains, inp.metric_value, rules)

    # stored bars of each fold's test window
    fold_of = folds.select("fold", "test_start_s")
    step, test = DEFAULT.analytics.step_days * 86400, DEFAULT.analytics.test_days * 86400
    t0 = fold_of.agg(F.min("test_start_s")).scalar()
    rel = F.unix_seconds("calculating_at") - t0
    k = F.floor(rel / step).cast("long")
    vals = (inp.metric_value.where((rel >= 0) & ((rel - k * step) < test)).withColumn("fold", k)
            .join(fold_of.select("fold"), "fold"))

    act = {r.metric_id: r for r in rules}
    rid = F.col("metric_id")
    side_of = F.create_map(*[x for r in rules for x in (F.lit(r.metric_id), F.lit(r.side))])
    catalog_w = F.create_map(*[x for r in rules for x in (F.lit(r.metric_id), F.lit(float(r.weight)))])
    fold_w = F.lit(None).cast("double")
    for i in act:
        fold_w = F.when(rid == i, F.col(f"w_{i}")).otherwise(fold_w)
    scored = vals.join(weights, "fold", "left").select(
        "fold", *SERIES, "calculating_at", "metric_value", F.try_element_at(side_of, rid).alias("side"),
        F.try_element_at(catalog_w, rid).alias("w_catalog"), fold_w.alias("w_fold"), *[f"w_{i}" for i in act])

    def side_sum(weight_col: str, side: str):
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col("metric_value").cast("double") * F.col(weight_col))),
                          F.lit(0.0))

    def max_expr(prefix: str | None):
        totals = []
        for side in SIDES:
            t = F.lit(0.0)
            for r in rules:
                if r.side != side:
                    continue
                w = F.lit(float(r.weight)) if prefix is None else F.coalesce(F.first(f"w_{r.metric_id}"),
                                                                             F.lit(float(r.weight)))
                t = t + F.when(r.applies() & (w > 0), w).otherwise(F.lit(0.0))
            totals.append(t)
        return F.greatest(*totals)

    bars = scored.groupBy("fold", *SERIES, "calculating_at").agg(
        side_sum("w_catalog", "BUY").alias("cb"), side_sum("w_catalog", "SELL").alias("cs"),
        side_sum("w_fold", "BUY").alias("fb"), side_sum("w_fold", "SELL").alias("fs"),
        max_expr(None).alias("cm"), max_expr("w").alias("fm"))
    stacked = (bars.select("fold", *SERIES, "calculating_at", F.lit("catalog").alias("weights"),
                           F.col("cb").alias("buy_score"), F.col("cs").alias("sell_score"), F.col("cm").alias("max_score"))
               .unionByName(bars.select("fold", *SERIES, "calculating_at", F.lit("reweighted").alias("weights"),
                                        F.col("fb").alias("buy_score"), F.col("fs").alias("sell_score"),
                                        F.col("fm").alias("max_score"))))
    signals = sg.signal_generate(stacked, inp.wide_for(vals), keep=("fold", "weights")).withColumn(
        "signal_id", F.xxhash64("weights", *SERIES, "signal_time"))
    labelled = oc.trade_outcome(signals, inp.kline_bar).select("signal_id", "result_status", "pnl_pct")
    per = (signals.where(F.col("signal_type").isin(*SIDES)).join(labelled, "signal_id", "left")
           .groupBy("fold", "weights").agg(
               F.count(F.lit(1)).alias("signals"), F.count("result_status").alias("settled"),
               F.avg(F.when(F.col("result_status").isNotNull(), (F.col("result_status") == "WIN").cast("double")))
               .alias("win_rate"), F.avg("pnl_pct").alias("expectancy")))
    wide_per = per.groupBy("fold").pivot("weights", ["catalog", "reweighted"]).agg(
        F.first("signals").alias("signals"), F.first("settled").alias("settled"),
        F.first("win_rate").alias("win_rate"), F.first("expectancy").alias("expectancy"))
    train_n = trains.groupBy("fold").agg(F.count(F.lit(1)).alias("train_trades"))
    out = folds.join(train_n, "fold", "left").join(wide_per, "fold", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        F.col("fold").cast("int").alias("fold"), F.timestamp_seconds("test_start_s").alias("test_start"),
        F.coalesce("train_trades", zero).alias("train_trades"),
        F.coalesce("catalog_signals", zero).alias("catalog_signals"), "catalog_win_rate", "catalog_expectancy",
        F.coalesce("reweighted_signals", zero).alias("reweighted_signals"), "reweighted_win_rate",
        "reweighted_expectancy")
