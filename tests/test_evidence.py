"""Level search, win probability, effect intervals and price moves after news, against plain computations."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.operators import evidence, tone
from tidemark.plans import news, performance
from tidemark.plans.common import Inputs


@pytest.fixture(scope="module")
def inp(spark, sf001):
    return Inputs(spark, sf001)


def fitted(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Newton's method on mean log loss plus the penalised squares; the last weight is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    keep, w = np.append(np.full(x.shape[1] - 1, 2 * penalty), 0.0), np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(y) + np.diag(keep), x.T @ (p - y) / len(y) + keep * w)
    return w


def test_win_probability_minimises_the_penalised_loss(spark, inp, sf001):
    signals = inp.trade_signal.where("signal_type in ('BUY', 'SELL')").toPandas()
    trades, values = inp.trades.toPandas(), inp.metric_value.toPandas()
    middle = signals.signal_time.min() + (signals.signal_time.max() - signals.signal_time.min()) / 2
    metrics = sorted(values.metric_id.unique())
    at = {(r.symbol_id, r.interval_id, r.calculating_at, r.metric_id): float(r.metric_value) for r in values.itertuples()}

    def vectors(rows):
        return np.array([[at.get((r.symbol_id, r.interval_id, r.signal_time, m), 0.0) for m in metrics] for r in rows.itertuples()]).reshape(len(rows), -1)

    expected = {}
    for side in ("BUY", "SELL"):
        train = trades[(trades.signal_type == side) & (trades.confirmed_at < middle)]
        later = signals[(signals.signal_type == side) & (signals.signal_time >= middle)]
        w = fitted(vectors(train), train.is_win.to_numpy(), 0.005)
        expected |= dict(zip(later.signal_id, 1 / (1 + np.exp(-(vectors(later) @ w[:-1] + w[-1])))))
    got = {r.signal_id: r.win_probability for r in performance.win_probability(spark, sf001).collect()}
    assert got.keys() == expected.keys() and got
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-5


def test_win_probability_without_losses_or_trades(spark, inp):
    """All earlier BUY trades won and there is no SELL trade."""
    trades = inp.trades.where("signal_type = 'BUY'").withColumn("is_win", F.lit(1))
    got = evidence.win_probability(inp.trade_signal, trades, inp.metric_value).groupBy("signal_type").agg(F.collect_set("win_probability").alias("p")).collect()
    assert {r.signal_type: r.p for r in got} == {"BUY": [1.0], "SELL": []}


def test_interval_covers_all_resamples_of_few_blocks():
    blocks = pd.DataFrame([(8, 6, 10, 3), (5, 1, 9, 4), (20, 15, 3, 2), (7, 5, 30, 11)], columns=["n_with", "wins_with", "n_without", "wins_without"])
    every = []
    for drawn in itertools.product(range(4), repeat=4):
        n1, w1, n0, w0 = blocks.iloc[list(drawn)].sum()
        every.append(w1 / n1 - w0 / n0)
    low, high = evidence.effect_interval(blocks, 4)
    every = np.array(every)
    assert (every < low - 1e-12).mean() <= 0.035 and (every <= low + 1e-12).mean() >= 0.015
    assert (every > high + 1e-12).mean() <= 0.035 and (every >= high - 1e-12).mean() >= 0.015


def test_repeated_trades_do_not_narrow_the_interval(inp):
    once = evidence.metric_effect_interval(inp.trades, inp.metric_value).toPandas().set_index("metric_id").sort_index()
    twice = evidence.metric_effect_interval(inp.trades.unionByName(inp.trades), inp.metric_value).toPandas().set_index("metric_id").sort_index()
    pd.testing.assert_frame_equal(once, twice)
    contribution = {r.metric_id: r for r in performance.metric_contribution(inp.spark, inp.root).collect()}
    for m, r in once.iterrows():
        c = contribution[m]
        if None not in (c.win_rate_with, c.win_rate_without):
            assert abs(r.effect - (c.win_rate_with - c.win_rate_without)) < 1e-12 and (r.blocks < 2 or r.low <= r.effect + 1e-9)
    assert set(once.index) == set(contribution)


def test_tone_of_held_out_extracts(spark, inp):
    """Labels are learned from four texts in five and checked on the rest; copies of a text stay on one side."""
    rows = inp.news_label.where("label is not null")
    back = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    found = tone.tone_scores(rows.where(back), tone.fit_tone(rows.where(~back)), "label").collect()
    right = sum(r.label == r.model_label for r in found) / len(found)
    usual = max(sum(r.label == t for r in found) for t in tone.TONES) / len(found)
    assert right > usual + 0.15, (right, usual)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "word")], "id long, text string")
    assert {-1 <= r.model_score <= 1 for r in tone.tone_scores(odd, tone.fit_tone(rows), "id").collect()} == {True}
