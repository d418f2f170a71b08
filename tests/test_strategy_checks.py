"""Account value, engine variants and patterns out of sample, against plain loops over the same tables."""

from __future__ import annotations

import itertools
from collections import defaultdict
from dataclasses import replace
from datetime import datetime, timezone

import pytest

from tidemark.config import DEFAULT
from tidemark.operators import portfolio
from tidemark.operators.patterns import pattern_validation
from tidemark.plans import indicators, patterns
from tidemark.plans.common import Inputs

BARS = "symbol_id long, interval_id long, open_time timestamp, close_time timestamp, high_price double, low_price double, close_price double"
SIGNALS = "signal_id long, symbol_id long, interval_id long, signal_time timestamp, signal_type string, entry_price double, take_profit_price double, stop_loss_price double"


@pytest.fixture(scope="module")
def inp(spark, sf001):
    return Inputs(spark, sf001)


def at(minutes: int) -> datetime:
    return datetime.fromtimestamp(60 * minutes, timezone.utc)


def mean(values):
    values = list(values)
    return sum(values) / len(values) if values else None


def near(a, b) -> bool:
    return a == b or (None not in (a, b) and abs(a - b) < 1e-7)


def test_account_of_two_positions_by_hand(spark):
    """The BUY wins 10 % in the bar that ends at 2:15; the SELL never closes and has no price of its own coin."""
    bars = [(1, 1, at(15 * k), at(15 * k + 15), 111.0 if k == 8 else 100.0 + k, 99.0, 100.0 + k) for k in range(17)]
    signals = [(1, 1, 1, at(60), "BUY", 100.0, 110.0, 90.0), (2, 2, 1, at(121), "SELL", 50.0, 40.0, 60.0), (3, 1, 1, at(0), "SIDEWAY", None, None, None), (4, 1, 1, at(0), "BUY", 0.0, 1.0, 0.0)]
    rows = portfolio.portfolio_equity(spark.createDataFrame(signals, SIGNALS), spark.createDataFrame(bars, BARS)).orderBy("time").collect()
    assert [(r.open_buys, r.open_sells, round(r.realised, 9), round(r.unrealised, 9), round(r.drawdown, 9)) for r in rows] == [(1, 0, 0.0, 7.0, 0.0), (0, 1, 10.0, 0.0, 0.0)]
    assert portfolio.portfolio_equity(spark.createDataFrame([], SIGNALS), spark.createDataFrame(bars, BARS)).count() == 0


@pytest.mark.parametrize("train, test_days, step", [(2, 1, 1), (3, 2, 2)])
def test_patterns_equal_all_subsets_of_the_baskets(inp, train, test_days, step):
    day, cfg = 86400, replace(DEFAULT.analytics, train_days=train, test_days=test_days, step_days=step)
    items = {r.signal_id: r["items"] for r in patterns.baskets(inp).collect()}
    trades = [(r.signal_time.timestamp(), r.confirmed_at.timestamp(), r.is_win, items[r.signal_id]) for r in inp.trades.collect()]
    start, expected = min(t[0] for t in trades) // day * day + train * day, {}
    for fold in itertools.count():
        test = start + fold * step * day
        if test > max(t[0] for t in trades):
            break
        parts = [[t for t in trades if test - train * day <= t[1] < test], [t for t in trades if test <= t[0] < test + test_days * day]]
        found = defaultdict(lambda: [0, 0, 0, 0])
        for side, rows in enumerate(parts):
            for _, _, win, codes in rows:
                for n in range(1, len(codes) + 1):
                    for p in itertools.combinations(codes, n):
                        found[p][2 * side] += 1
                        found[p][2 * side + 1] += win
        for p, (n, w, m, x) in found.items():
            if n and 10 * n >= len(parts[0]):
                expected[fold, p] = (n, w / n, m, x / m if m else None, *[mean(t[2] for t in rows) for rows in parts])
    got = {(r.fold, tuple(r["items"])): r for r in pattern_validation(inp.trades, inp.metric_value, inp.metric_rule, cfg).collect()}
    assert got.keys() == expected.keys() and got
    for k, (n, p, m, q, base, later) in expected.items():
        r = got[k]
        lifts = [p / base if base else None, q / later if q is not None and later else None]
        assert (r.train_trades, r.test_trades) == (n, m) and near(r.train_p_win, p) and near(r.test_p_win, q)
        assert near(r.train_lift, lifts[0]) and near(r.test_lift, lifts[1])
        assert r.held == (None if None in lifts else lifts[0] > 1 and lifts[1] > 1)


@pytest.mark.parametrize("job", [indicators.indicator_ema, indicators.indicator_directional, indicators.indicator_stoch_rsi])
def test_single_indicators_equal_the_whole_frame(spark, inp, sf001, job):
    got = job(spark, sf001)
    assert got.exceptAll(inp.wide.select(*got.columns)).isEmpty() and got.count() == inp.kline_bar.count()
