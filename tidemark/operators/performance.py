"""Strategy performance, regimes, regressions and rule research.

Trades are settled results joined to their BUY or SELL signal.  Every
per-trade measure is a window over one series of trades ordered by
confirmation time, so it shares one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import DAY, DEFAULT, SIDES
from tidemark.functions.columns import SERIES, series_window


def settled_trades(results: DataFrame, signals: DataFrame) -> DataFrame:
    sig = signals.where(F.col("signal_type").isin(*SIDES)).select(
        "signal_id", "symbol_id", "interval_id", "signal_time", "signal_type")
    return (results.where(F.col("pnl_pct").isNotNull() & F.col("confirmed_at").isNotNull())
            .select("signal_id", "result_status", "pnl_pct", "confirmed_at")
            .join(sig, "signal_id")
            .withColumn("is_win", (F.col("result_status") == "WIN").cast("int")))


def trade_window() -> Window:
    return Window.partitionBy(*SERIES).orderBy("confirmed_at", "signal_time", "signal_id")


def equity_curve(trades: DataFrame, compound: bool = False) -> DataFrame:
    """Running sum of PnL (or compounded growth), its running peak from 0 and the drawdown.

    Trades overlap and carry no position size, so the default adds
    percentages.  With ``compound`` the equity is the percentage growth of one
    unit reinvested in every trade, exp(sum(log1p(r))) - 1, still a running
    window aggregate.
    """
    w = trade_window()
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    if compound:
        growth = (F.exp(F.sum(F.log1p(F.col("pnl_pct") / 100.0)).over(run)) - F.lit(1.0)) * F.lit(100.0)
    else:
        growth = F.sum("pnl_pct").over(run)
    t = trades.select("*", F.row_number().over(w).cast("int").alias("seq"), growth.alias("equity"))
    t = t.withColumn("peak", F.greatest(F.lit(0.0), F.max("equity").over(run)))
    t = t.withColumn("drawdown", F.col("equity") - F.col("peak"))
    return t.withColumn("worst_drawdown", F.min("drawdown").over(run))


def rolling(trades: DataFrame, n: int = DEFAULT.analytics.rolling_trades) -> DataFrame:
    """Expectancy and win rate of the latest ``n`` trades, null until ``n`` exist."""
    w = trade_window()
    frame = w.rowsBetween(1 - n, 0)
    full = F.count(F.lit(1)).over(frame) == n
    return trades.select("*", F.row_number().over(w).cast("int").alias("seq"),
                         F.when(full, F.avg("pnl_pct").over(frame)).alias("expectancy"),
                         F.when(full, F.avg(F.col("is_win").cast("double")).over(frame)).alias("win_rate"))


def winrate_stability(rolled: DataFrame) -> DataFrame:
    wr = F.col("win_rate")
    return rolled.groupBy(*SERIES).agg(F.count(wr).alias("windows"), F.stddev_pop(wr).alias("win_rate_std"),
                                       F.min(wr).alias("win_rate_min"), F.max(wr).alias("win_rate_max"))


def edge_degradation(rolled: DataFrame, k: int = DEFAULT.analytics.degradation_falls) -> DataFrame:
    """True when expectancy fell ``k`` times in a row, null while any value is missing."""
    w = trade_window()
    e = [F.col("expectancy")] + [F.lag("expectancy", i).over(w) for i in range(1, k + 1)]
    all_known = e[0].isNotNull()
    falling = F.lit(True)
    for i in range(k):
        all_known = all_known & e[i + 1].isNotNull()
        falling = falling & (e[i] < e[i + 1])
    return rolled.select(*SERIES, "signal_id", "seq", F.when(all_known, falling).alias("degrading"))


def strategy_summary(curve: DataFrame) -> DataFrame:
    return curve.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("trades"), F.sum("is_win").cast("long").alias("wins"),
        (F.sum("is_win") / F.count(F.lit(1))).alias("win_rate"), F.avg("pnl_pct").alias("expectancy"),
        F.sum("pnl_pct").alias("total_pnl"), F.min("drawdown").alias("max_drawdown"))


def regime(cfg=DEFAULT.analytics, squeeze: float = DEFAULT.signals.squeeze_width) -> Column:
    adx, w = F.col("adx14"), F.col("bb_width")
    return (F.when(adx.isNull() | w.isNull(), F.lit(None).cast("string"))
            .when(w < squeeze, "SQUEEZE").when(adx >= cfg.trending_adx, "TRENDING")
            .when(w >= cfg.expansion_width, "EXPANSION").otherwise("SIDEWAYS"))


def regime_performance(trades: DataFrame, wide: DataFrame) -> DataFrame:
    bars = wide.select(*SERIES, F.col("close_time").alias("signal_time"), regime().alias("regime"))
    j = trades.join(bars, [*SERIES, "signal_time"], "left").withColumn("regime", F.coalesce("regime", F.lit("UNKNOWN")))
    return j.groupBy("interval_id", "regime").agg(
        F.count(F.lit(1)).alias("trades"), F.avg(F.col("is_win").cast("double")).alias("win_rate"),
        F.avg("pnl_pct").alias("expectancy"))


def regime_radar(signals: DataFrame, wide: DataFrame, cfg=DEFAULT.analytics) -> DataFrame:
    sig = signals.where(F.col("signal_type").isin(*SIDES)).select("signal_id", *SERIES, "signal_time", "signal_type")
    bars = wide.select(*SERIES, F.col("close_time").alias("signal_time"), "adx14", "bb_width", "rsi14", "macd_hist")
    j = sig.join(bars, [*SERIES, "signal_time"], "left")
    s = F.when(F.col("signal_type") == "BUY", F.lit(1.0)).otherwise(F.lit(-1.0))

    def agrees(x: Column) -> Column:
        return F.when((x * s) > 0, F.lit(1.0)).otherwise(F.lit(0.0))

    m1, m2 = F.col("rsi14") - F.lit(50.0), F.col("macd_hist")
    align = F.when(m1.isNull() | m2.isNull(), F.lit(None).cast("double")).otherwise((agrees(m1) + agrees(m2)) / 2.0)
    return j.select("signal_id", F.least(F.col("adx14") / cfg.radar_adx_scale, F.lit(1.0)).alias("trend_strength"),
                    F.least(F.col("bb_width") / cfg.radar_width_scale, F.lit(1.0)).alias("volatility"),
                    align.alias("momentum_alignment"))


def price_regression(bars: DataFrame, n: int = DEFAULT.analytics.regression_bars) -> DataFrame:
    """Rolling least-squares line of close over the last ``n`` bars (x = 1..n).

    The fit uses Spark's streaming covariance aggregates over a row frame:
    slope = cov(x, y) / var(x) is shift-invariant, so the series row number
    stands in for x.
    """
    w = series_window()
    frame = w.rowsBetween(1 - n, 0)
    y = F.col("close")
    b = bars.select(*SERIES, "open_time", "close_time", F.col("close_price").cast("double").alias("close"),
                    F.row_number().over(w).cast("double").alias("_x"))
    x = F.col("_x")
    b = b.select("*", F.count(F.lit(1)).over(frame).alias("_n"), F.covar_pop(x, y).over(frame).alias("_cxy"),
                 F.var_pop(x).over(frame).alias("_vx"), F.var_pop(y).over(frame).alias("_vy"),
                 F.avg(y).over(frame).alias("_my"), F.avg(x).over(frame).alias("_mx"))
    b = b.where(F.col("_n") == n)
    slope = F.col("_cxy") / F.col("_vx")
    fitted = F.col("_my") + slope * (F.col("_x") - F.col("_mx"))
    syy = F.col("_vy") * n
    sse = F.greatest(F.lit(0.0), syy - F.col("_cxy") * F.col("_cxy") / F.col("_vx") * n)
    r2 = F.when(F.col("_vy") != 0, F.lit(1.0) - sse / syy)
    return b.select(*SERIES, "close_time", "close", slope.alias("slope"), fitted.alias("fitted"), r2.alias("r2"),
                    sse.alias("sse"))


def regression_deviation(fit: DataFrame, n: int = DEFAULT.analytics.regression_bars,
                         z: float = DEFAULT.analytics.regression_z) -> DataFrame:
    resid = F.col("close") - F.col("fitted")
    s = F.sqrt(F.col("sse") / F.lit(float(n)))
    zz = F.when(s != 0, resid / s)
    zone = (F.when(zz.isNull(), F.lit(None).cast("string")).when(zz >= z, "OVERBOUGHT")
            .when(zz <= -z, "OVERSOLD").otherwise("NORMAL"))
    return fit.select(*SERIES, "close_time", resid.alias("residual"), zz.alias("z"), zone.alias("zone"))


def metric_contribution(trades: DataFrame, values: DataFrame) -> DataFrame:
    """Trade counts and wins with and without each rule firing at signal time."""
    v = values.select(*SERIES, F.col("calculating_at").alias("signal_time"), "metric_id", "metric_value")
    j = trades.select(*SERIES, "signal_time", "is_win").join(v, [*SERIES, "signal_time"])
    on, off = F.col("metric_value") == 1, F.col("metric_value") == 0
    out = j.groupBy("metric_id").agg(
        F.count_if(on).alias("n_with"), F.coalesce(F.sum(F.when(on, F.col("is_win"))), F.lit(0)).cast("long").alias("wins_with"),
        F.count_if(off).alias("n_without"),
        F.coalesce(F.sum(F.when(off, F.col("is_win"))), F.lit(0)).cast("long").alias("wins_without"))
    return out.select("metric_id", "n_with", "wins_with",
                      F.when(F.col("n_with") > 0, F.col("wins_with") / F.col("n_with")).alias("win_rate_with"),
                      "n_without", "wins_without",
                      F.when(F.col("n_without") > 0, F.col("wins_without") / F.col("n_without")).alias("win_rate_without"))


def metric_significance(contrib: DataFrame, z_min: float = DEFAULT.analytics.significance_z) -> DataFrame:
    n1, n2 = F.col("n_with"), F.col("n_without")
    p = (F.col("wins_with") + F.col("wins_without")) / (n1 + n2)
    ok = (n1 > 0) & (n2 > 0) & (p > 0) & (p < 1)
    z = F.when(ok, (F.col("win_rate_with") - F.col("win_rate_without")) /
               F.sqrt(p * (F.lit(1.0) - p) * (F.lit(1.0) / n1 + F.lit(1.0) / n2)))
    return contrib.select("metric_id", z.alias("z"), (F.abs(z) >= z_min).alias("significant"))


def metric_reweight(catalog: DataFrame, contrib: DataFrame, trades: DataFrame,
                    prior: float = DEFAULT.analytics.reweight_prior) -> DataFrame:
    base = trades.agg(F.avg(F.col("is_win").cast("double")).alias("base_rate"))
    j = catalog.select("metric_id", F.col("metric_weight").cast("double").alias("metric_weight")) \
        .join(contrib.select("metric_id", "n_with", "win_rate_with"), "metric_id", "left")
    n = F.coalesce(F.col("n_with"), F.lit(0)).cast("long")
    br = base.scalar()
    lift = F.when((n > 0) & (br != 0), F.col("win_rate_with") / br)
    proposed = F.when(lift.isNull(), F.col("metric_weight")).otherwise(
        F.col("metric_weight") * (F.lit(1.0) + (lift - F.lit(1.0)) * n / (n + F.lit(prior))))
    return j.select("metric_id", "metric_weight", n.alias("n"), lift.alias("lift"), proposed.alias("proposed_weight"))


def walk_forward(trades: DataFrame, cfg=DEFAULT.analytics):
    """(folds, train rows, test rows) of the walk-forward split of settled trades.

    T0 is midnight UTC of the earliest signal.  Fold k tests signals in
    [T0 + train + k*step, + test) and trains on trades confirmed in the
    ``train_days`` before that.  Folds come from a one-row aggregate exploded
    into a sequence, and each trade is routed to its few folds
    arithmetically, so no trade is paired with every fold.
    """
    day = DAY
    train, test, step = cfg.train_days * day, cfg.test_days * day, cfg.step_days * day
    t = trades.withColumn("_st", F.unix_seconds("signal_time")).withColumn("_ct", F.unix_seconds("confirmed_at"))
    bounds = t.agg(F.min("_st").alias("_lo"), F.max("_st").alias("_hi"))
    t0 = F.floor(F.col("_lo") / day) * day
    k_max = F.floor((F.col("_hi") - F.col("_t0") - train) / step).cast("long")
    folds = bounds.select(t0.alias("_t0"), "_hi").select(
        "_t0", F.explode(F.when(k_max >= 0, F.sequence(F.lit(0).cast("long"), k_max))).alias("fold"))
    folds = folds.select("fold", (F.col("_t0") + train + F.col("fold") * step).alias("test_start_s"))
    t0s = bounds.select(t0.alias("_t0")).scalar()
    rel_s = F.col("_st") - t0s - train
    test_fold = F.floor(rel_s / step).cast("long")
    tests = t.where((rel_s >= 0) & ((rel_s - test_fold * step) < test)).withColumn("fold", test_fold)
    rel_c = F.col("_ct") - t0s
    k_hi = F.floor(rel_c / step).cast("long")
    cands = F.sequence(k_hi - F.lit((cfg.train_days + cfg.step_days - 1) // cfg.step_days), k_hi)
    trains = (t.withColumn("_rc", rel_c).withColumn("fold", F.explode(cands))
              .where((F.col("fold") >= 0) & (F.col("_rc") >= F.col("fold") * step)
                     & (F.col("_rc") < F.col("fold") * step + train)))
    return folds, trains.drop("_st", "_ct", "_rc"), tests.drop("_st", "_ct")


def rolling_validation(trades: DataFrame, cfg=DEFAULT.analytics) -> DataFrame:
    """In-sample and out-of-sample win rate and expectancy per walk-forward fold."""
    folds, trains, tests = walk_forward(trades, cfg)
    tr = trains.groupBy("fold").agg(F.count(F.lit(1)).alias("train_trades"),
                                    F.avg(F.col("is_win").cast("double")).alias("train_win_rate"),
                                    F.avg("pnl_pct").alias("train_expectancy"))
    te = tests.groupBy("fold").agg(F.count(F.lit(1)).alias("test_trades"),
                                   F.avg(F.col("is_win").cast("double")).alias("test_win_rate"),
                                   F.avg("pnl_pct").alias("test_expectancy"))
    out = folds.join(tr, "fold", "left").join(te, "fold", "left")
    return out.select(F.col("fold").cast("int").alias("fold"), F.timestamp_seconds("test_start_s").alias("test_start"),
                      F.coalesce("train_trades", F.lit(0)).alias("train_trades"), "train_win_rate", "train_expectancy",
                      F.coalesce("test_trades", F.lit(0)).alias("test_trades"), "test_win_rate", "test_expectancy")
