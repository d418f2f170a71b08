"""What settled trades teach about rules: the chance of a win, and honest intervals for a rule's effect."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.config import DAY, SIDES
from tidemark.functions.columns import SERIES

PENALTY = 0.005
BLOCK_DAYS, RESAMPLES, TAIL = 5, 20_000, 0.025


def rule_vectors(signals: DataFrame, values: DataFrame, metrics: list[int]) -> DataFrame:
    """Signals with ``features``, the stored value of each rule at signal time; 0 where none is stored."""
    v = values.groupBy(*SERIES, F.col("calculating_at").alias("signal_time")).agg(
        F.map_from_entries(F.collect_set(F.struct("metric_id", F.col("metric_value").cast("double")))).alias("fired"))
    cells = [F.coalesce(F.try_element_at("fired", F.lit(m).cast("long")), F.lit(0.0)) for m in metrics]
    features = F.array(*cells) if cells else F.array(F.lit(0.0))
    return signals.join(v, [*SERIES, "signal_time"], "left").withColumn("features", array_to_vector(features)).drop("fired")


def win_probability(signals: DataFrame, trades: DataFrame, values: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Chance of a win of each later BUY and SELL signal, learned from trades settled before.

    The split is the middle of the signals' time span.  Each side has its own
    logistic regression, which minimises mean log loss plus ``penalty`` times the
    squared coefficients.  The catalog of rules is a small fixed table, so its ids
    are collected; trades and signals stay distributed.
    """
    sides = signals.where(F.col("signal_type").isin(*SIDES)).select("signal_id", *SERIES, "signal_time", "signal_type")
    middle = sides.agg(((F.unix_micros(F.min("signal_time")) + F.unix_micros(F.max("signal_time"))) / 2).alias("m")).first().m
    metrics = sorted(r.metric_id for r in values.select("metric_id").distinct().collect())
    settled = trades.where(F.unix_micros("confirmed_at") < F.lit(middle)).select(*SERIES, "signal_time", "signal_type", F.col("is_win").cast("double").alias("label"))
    train = rule_vectors(settled, values, metrics).checkpoint()
    later = rule_vectors(sides.where(F.unix_micros("signal_time") >= F.lit(middle)), values, metrics)
    known = {r.signal_type: r for r in train.groupBy("signal_type").agg(F.min("label").alias("low"), F.max("label").alias("high")).collect()}
    parts = []
    for side in SIDES:
        own = later.where(F.col("signal_type") == side)
        if side not in known or known[side].low == known[side].high:
            p = F.lit(known[side].low if side in known else None).cast("double")
        else:
            model = LogisticRegression(regParam=2 * penalty, elasticNetParam=0.0, standardization=False, maxIter=1000, tol=1e-12, family="binomial")
            own, p = model.fit(train.where(F.col("signal_type") == side)).transform(own), vector_to_array("probability")[1]
        parts.append(own.select("signal_id", "signal_type", p.alias("win_probability")))
    return parts[0].unionByName(parts[1])


def effect_interval(blocks: pd.DataFrame, n_blocks: int, resamples: int = RESAMPLES, seed: int = 7) -> tuple[float, float]:
    """Quantiles of the difference in win rate over resampled blocks, given as rows of n_with, wins_with, n_without and wins_without."""
    stats = np.zeros((n_blocks, 4))
    stats[:len(blocks)] = blocks[["n_with", "wins_with", "n_without", "wins_without"]]
    drawn = np.random.default_rng(seed).multinomial(n_blocks, np.full(n_blocks, 1 / n_blocks), resamples)
    n1, w1, n0, w0 = (drawn @ stats).T
    able = (n1 > 0) & (n0 > 0)
    effect = w1[able] / n1[able] - w0[able] / n0[able]
    return tuple(np.quantile(effect, [TAIL, 1 - TAIL], method="inverted_cdf"))


def metric_effect_interval(trades: DataFrame, values: DataFrame) -> DataFrame:
    """Each rule's effect on the win rate with an interval from resampled blocks of time.

    Trades that overlap in time share their price path, so whole blocks of
    ``BLOCK_DAYS`` days are drawn, not trades.  A rule has at most one row of counts
    for each block, whose number grows with the time span alone.
    """
    block = F.floor(F.unix_seconds("signal_time") / (BLOCK_DAYS * DAY))
    v = values.select(*SERIES, F.col("calculating_at").alias("signal_time"), "metric_id", "metric_value")
    on, off, won = F.col("metric_value") == 1, F.col("metric_value") == 0, F.col("is_win") == 1
    counts = trades.join(v, [*SERIES, "signal_time"]).groupBy("metric_id", block.alias("block")).agg(
        F.count_if(on).alias("n_with"), F.count_if(on & won).alias("wins_with"), F.count_if(off).alias("n_without"), F.count_if(off & won).alias("wins_without"))
    total = trades.agg(F.count_distinct(block).alias("n")).scalar()

    def interval(rows: pd.DataFrame) -> pd.DataFrame:
        n, low, high = int(rows["blocks"].iloc[0]), None, None
        n1, w1, n0, w0 = rows[["n_with", "wins_with", "n_without", "wins_without"]].sum()
        effect = w1 / n1 - w0 / n0 if n1 and n0 else None
        if effect is not None and n > 1:
            low, high = effect_interval(rows.sort_values("block"), n)
        significant = None if low is None else bool(low > 0 or high < 0)
        return pd.DataFrame({"metric_id": rows["metric_id"].iloc[:1], "blocks": n, "effect": effect, "low": low, "high": high, "significant": significant})

    return counts.withColumn("blocks", total).groupBy("metric_id").applyInPandas(
        interval, "metric_id long, blocks long, effect double, low double, high double, significant boolean")
