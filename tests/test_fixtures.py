"""Small hand-checked cases built inside the tests (all rows are made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.config import IndicatorSettings
from tidemark.operators import candles as cd
from tidemark.operators import indicators as ind
from tidemark.operators import metrics as mt
from tidemark.operators import news as nw
from tidemark.operators import patterns as pt
from tidemark.operators import performance as pf
from tidemark.operators import signals as sg
from tidemark.operators import warehouse as wh

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
BARS = [(10, 11, 9, 10, 100), (10, 12, 10, 11, 150), (11, 13, 11, 12, 120), (12, 12, 10, 11, 80),
        (11, 14, 11, 13, 200), (13, 14, 12, 13, 90), (13, 13, 11, 12, 110), (12, 15, 12, 14, 160)]
PERIOD3 = IndicatorSettings(sma_period=3, ema_periods=(3,), rsi_period=3, atr_period=3, di_period=3, bb_period=3,
                            stoch_period=3, macd_fast=2, macd_slow=3, macd_signal=2)
BAR_SCHEMA = ("symbol_id long, interval_id long, open_time timestamp, close_time timestamp, open_price decimal(20,10), "
              "high_price decimal(20,10), low_price decimal(20,10), close_price decimal(20,10), volume decimal(38,18)")


def bars_frame(spark, rows=BARS, minutes=15):
    step = dt.timedelta(minutes=minutes)
    data = [(1, 1, T0 + i * step, T0 + (i + 1) * step, *[Decimal(v) for v in r]) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, BAR_SCHEMA)


def test_recursive_kernel_period_three():
    pdf = pd.DataFrame({"open_time": range(8), "high": [float(r[1]) for r in BARS],
                        "low": [float(r[2]) for r in BARS], "close": [float(r[3]) for r in BARS]})
    out = ind.recursive_kernel(pdf, PERIOD3).round(4)
    assert out["ema3"].tolist()[2:] == [11, 11, 12, 12.5, 12.25, 13.125]
    assert out["rsi14"].tolist()[3:] == [66.6667, 83.3333, 83.3333, 53.3333, 77.5641]
    assert out["atr14"].tolist()[3:] == [2, 2.3333, 2.2222, 2.1481, 2.4321]
    assert out["plus_di14"].tolist()[3:] == [33.3333, 47.6190, 33.3333, 22.9885, 40.9475]
    assert out["minus_di14"].tolist()[3:] == [16.6667, 9.5238, 6.6667, 20.1149, 11.8443]
    assert out["adx14"].tolist()[5:] == [55.5556, 39.2593, 44.5489]
    assert out["stoch_rsi"].tolist()[5:] == [1, 0, 0.8077]
    assert out["rsi14"].isna().tolist()[:3] == [True] * 3


def test_window_indicators_period_three(spark):
    out = ind.window_indicators(bars_frame(spark), PERIOD3).orderBy("open_time").toPandas()
    assert out["sma14"].round(4).tolist()[2:] == [11, 11.3333, 12, 12.3333, 12.6667, 13]
    assert out["bb_up14"].round(4).tolist()[2:4] == [12.6330, 12.2761]
    assert out["bb_down14"].round(4).tolist()[5:] == [10.4477, 11.7239, 11.3670]
    assert [float(v) for v in out["obv_exact"]] == [0, 150, 270, 190, 390, 390, 280, 440]


def test_resample_four_bars(spark):
    out = cd.candle_resample(bars_frame(spark), 3600).orderBy("open_time").collect()
    got = [(float(r.open_price), float(r.high_price), float(r.low_price), float(r.close_price), float(r.volume),
            r.bar_count) for r in out]
    assert got == [(10, 13, 9, 11, 450, 4), (11, 15, 11, 14, 560, 4)]


RULES = [  # the ten published rules with made-up ids
    (1, "BTC_ADX_STRONG_2H", "ADX14", "ABOVE", 20, None, 1.00, "BUY", "Trend"),
    (2, "BTC_BUY_MACD_BULL_2H", "MACD", "CROSS_UP", None, None, 1.30, "BUY", "Momentum"),
    (3, "BTC_BUY_RSI_BULL_2H", "RSI14", "ABOVE", 50, None, 1.00, "BUY", "Momentum"),
    (4, "BTC_BUY_VOL_OK_2H", "BB_WIDTH", "ABOVE", 0.03, None, 0.80, "BUY", "Volatility"),
    (5, "BTC_SELL_TREND_DOWN_2H", "EMA200", "TREND_DOWN", None, None, 1.20, "SELL", "Trend"),
    (6, "BTC_SELL_ADX_WEAK_2H", "ADX14", "BELOW", 20, None, 1.00, "SELL", "Trend"),
    (7, "BTC_SELL_MACD_BEAR_2H", "MACD", "CROSS_DOWN", None, None, 1.30, "SELL", "Momentum"),
    (8, "BTC_SELL_MACD_HIST_DOWN_2H", "MACD_HIST", "TREND_DOWN", None, None, 1.20, "SELL", "Momentum"),
    (9, "BTC_SELL_RSI_BEAR_2H", "RSI14", "BELOW", 45, None, 1.00, "SELL", "Momentum"),
    (10, "BTC_SELL_FAIL_BB_UP_2H", "BB_UP14", "REJECT", None, None, 0.90, "SELL", "Volatility"),
]
RULE_SCHEMA = ("metric_id long, metric_code string, indicator_name string, direction string, "
               "threshold_start decimal(10,4), threshold_end decimal(10,4), metric_weight decimal(6,2), side string, "
               "category string, window_size int, is_active boolean, inclusive boolean, symbol_id long, interval_id long")


def rules_frame(spark):
    rows = [(i, c, ind_, d, None if a is None else Decimal(str(a)), None, Decimal(str(w)), s, cat, 1, True, True,
             None, None) for i, c, ind_, d, a, _, w, s, cat in RULES]
    return spark.createDataFrame(rows, RULE_SCHEMA)


CASES = [  # fired rule ids -> buy, sell, edge, confidence, signal, guard
    ({1, 2, 3, 4}, 4.10, 0, 4.10, 0.6212, "BUY", None),
    ({6, 8, 9}, 0, 3.20, 3.20, 0.4848, "SELL", None),
    ({1, 3, 5, 8}, 2.00, 2.40, 0.40, 0.3636, "SIDEWAY", "CONFLICT"),
    ({3, 8}, 1.00, 1.20, 0.20, 0.1818, "SIDEWAY", "WEAK_EDGE"),
    ({1, 3}, 2.00, 0, 2.00, 0.3030, "SIDEWAY", "CONFIDENCE_BAND"),
    ({5, 6, 7, 8, 9, 10}, 0, 6.60, 6.60, 1.0, "SIDEWAY", "CONFIDENCE_BAND"),
]


def test_scores_and_guards(spark):
    rules_df = rules_frame(spark)
    rules = mt.load_rules(rules_df)
    values, wide = [], []
    for k, (fired, *_rest) in enumerate(CASES):
        at = T0 + dt.timedelta(hours=2 * k)
        values += [(1, 4, at, i, Decimal(1 if i in fired else 0)) for i in range(1, 11)]
        wide.append((1, 4, at, 100.0, 2.0, 0.05))
    vdf = spark.createDataFrame(values, "symbol_id long, interval_id long, calculating_at timestamp, metric_id long, "
                                        "metric_value decimal(8,4)")
    wdf = spark.createDataFrame(wide, "symbol_id long, interval_id long, close_time timestamp, close double, "
                                      "atr14 double, bb_width double")
    scores = sg.side_scores(vdf, rules_df, rules)
    assert {float(r.max_score) for r in scores.collect()} == {6.6}
    sig = sg.edge_confidence(scores).join(sg.signal_generate(scores, wdf).withColumnRenamed("signal_time",
                                                                                           "calculating_at"),
                                          ["symbol_id", "interval_id", "calculating_at"]).orderBy("calculating_at")
    for row, (_, buy, sell, edge, conf, kind, guard) in zip(sig.collect(), CASES):
        assert float(row.buy_score) == pytest.approx(buy) and float(row.sell_score) == pytest.approx(sell)
        assert row.edge == pytest.approx(edge) and row.confidence == pytest.approx(conf, abs=1e-4)
        assert (row.signal_type, row.guard_reason) == (kind, guard)
    buy = sig.where("signal_type = 'BUY'").first()
    assert (buy.entry_price, buy.take_profit_price, buy.stop_loss_price) == (100.0, 104.0, 97.0)


OUTCOME_CASES = [  # side, following bars (high, low, close), expected status, exit, pnl
    ("BUY", [(102, 99, 101), (104, 100, 103)], "WIN", 104, 4),
    ("BUY", [(101, 96, 97), (105, 97, 104)], "LOSS", 97, -3),
    ("BUY", [(105, 96, 100)], "LOSS", 97, -3),
    ("BUY", [(102, 99, 101)] * 3, "EXPIRED", 101, 1),
    ("BUY", [(102, 99, 101)] * 2, None, None, None),
    ("SELL", [(101, 95, 96)], "WIN", 96, 4),
]


def test_equity_drawdown_and_rolling(spark):
    rows = [(i, 1, 4, T0 + dt.timedelta(hours=i), T0 + dt.timedelta(hours=i + 1), p, int(p > 0))
            for i, p in enumerate([4.0, -3.0, -3.0, 4.0], start=1)]
    trades = spark.createDataFrame(rows, "signal_id long, symbol_id long, interval_id long, signal_time timestamp, "
                                         "confirmed_at timestamp, pnl_pct double, is_win int")
    curve = pf.equity_curve(trades).orderBy("seq").collect()
    assert [r.equity for r in curve] == [4, 1, -2, 2]
    assert [r.drawdown for r in curve] == [0, -3, -6, -2]
    rolled = pf.rolling(trades, 3).orderBy("seq").collect()
    assert [None if r.expectancy is None else round(r.expectancy, 4) for r in rolled] == [None, None, -0.6667, -0.6667]
    assert [None if r.win_rate is None else round(r.win_rate, 4) for r in rolled] == [None, None, 0.3333, 0.3333]


def test_patterns_small_baskets(spark):
    baskets = spark.createDataFrame([(["A", "B", "C"],), (["A", "B"],), (["A", "C"],), (["B"],)], "items array<string>")
    sets = {tuple(r.items): r.freq for r in pt.frequent_itemsets(baskets, 0.5).collect()}
    assert sets == {("A",): 3, ("B",): 3, ("C",): 2, ("A", "B"): 2, ("A", "C"): 2}
    rules = {(tuple(r.antecedent), tuple(r.consequent)): (round(r.confidence, 4), round(r.lift, 4), r.support)
             for r in pt.association_rules(pt.frequent_itemsets(baskets, 0.5), 4, 0.6).collect()}
    assert rules == {(("A",), ("B",)): (0.6667, 0.8889, 0.5), (("B",), ("A",)): (0.6667, 0.8889, 0.5),
                     (("A",), ("C",)): (0.6667, 1.3333, 0.5), (("C",), ("A",)): (1.0, 1.3333, 0.5)}


def test_sentiment_window_and_asof(spark):
    rows = [(1, 1, T0 + dt.timedelta(minutes=10), 0.8 * 1.0 * 1.5), (2, 1, T0 + dt.timedelta(minutes=60), -0.2),
            (3, 1, T0 + dt.timedelta(minutes=119), 0.02), (4, 1, T0 + dt.timedelta(minutes=120), 0.5)]
    w = spark.createDataFrame(rows, "news_id long, symbol_id long, event_time timestamp, weighted_score double") \
        .withColumn("final_score", F.least(F.greatest("weighted_score", F.lit(-1.0)), F.lit(1.0)))
    windows = nw.sentiment_window(w)
    first = windows.where(F.col("window_start") == F.lit(T0)).first()
    assert first.news_count == 3 and first.sentiment == pytest.approx(0.2733, abs=1e-4)
    candles = spark.createDataFrame([(1, 4, T0 + dt.timedelta(hours=2)), (1, 4, T0 + dt.timedelta(hours=1))],
                                    "symbol_id long, interval_id long, close_time timestamp")
    got = {r.close_time: r.window_start for r in nw.sentiment_asof(candles, windows, "close_time").collect()}
    naive = T0.replace(tzinfo=None)
    assert got[naive + dt.timedelta(hours=2)] == naive
    assert got[naive + dt.timedelta(hours=1)] is None


def test_idempotent_append_twice(spark, tmp_path):
    path = str(tmp_path / "keys")
    spark.createDataFrame([(1,), (2,)], "k long").write.parquet(path + "/batch=b-seed")
    batch = spark.createDataFrame([(2,), (3,), (3,), (4,)], "k long")
    first = wh.idempotent_append(spark, batch, path, ["k"], ["k"])
    assert sorted(r.k for r in first.collect()) == [3, 4]
    assert wh.idempotent_append(spark, batch, path, ["k"], ["k"]).count() == 0
    assert wh.idempotent_append(spark, batch, path, ["k"], ["k"], batch_id="same").count() == 0
    # a retried batch id replaces its own folder instead of adding to it
    again = wh.idempotent_append(spark, spark.createDataFrame([(5,)], "k long"), path, ["k"], ["k"], batch_id="same")
    assert [r.k for r in again.collect()] == [5]
    again = wh.idempotent_append(spark, spark.createDataFrame([(5,)], "k long"), path, ["k"], ["k"], batch_id="same")
    assert [r.k for r in again.collect()] == [5]
    assert sorted(r.k for r in spark.read.parquet(path).collect()) == [1, 2, 3, 4, 5]


def test_compounded_equity(spark):
    rows = [(1, 1, 4, T0, T0 + dt.timedelta(hours=1), 10.0, 1), (2, 1, 4, T0, T0 + dt.timedelta(hours=2), -10.0, 0)]
    trades = spark.createDataFrame(rows, "signal_id long, symbol_id long, interval_id long, signal_time timestamp, "
                                         "confirmed_at timestamp, pnl_pct double, is_win int")
    curve = pf.equity_curve(trades, compound=True).orderBy("seq").collect()
    assert [round(r.equity, 9) for r in curve] == [10.0, -1.0]


def test_stream_candles_close_windows_under_watermark(spark, tmp_path):
    # made-up ticks of one symbol over four two-hour windows, one tick arriving far too late
    ticks = [("AAAUSDT", T0 + dt.timedelta(minutes=m), i, Decimal(p), 1)
             for i, (m, p) in enumerate([(5, "10.00"), (30, "12.00"), (90, "9.00"), (110, "11.00"), (130, "11.50"),
                                         (250, "13.00"), (400, "14.00")])]
    ticks.append(("AAAUSDT", T0 + dt.timedelta(minutes=20), 99, Decimal("50.00"), 1))
    schema = "symbol string, ts timestamp, tick_id long, price decimal(20,2), quantity long"
    src = tmp_path / "ticks"
    for k, row in enumerate(ticks):
        spark.createDataFrame([row], schema).write.parquet(str(src / f"part={k:02d}"))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(src))
    q = (cd.stream_candle_build(stream, 7200, "30 minutes").writeStream.format("memory").queryName("live_bars")
         .outputMode("append").option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.sql("SELECT * FROM live_bars ORDER BY open_time").collect()
    assert len(got) == 3  # the window of the 06:40 tick is still open
    first = got[0]
    assert (float(first.open), float(first.high), float(first.low), float(first.close), first.ticks) == (10, 12, 9, 11, 4)
    assert (float(got[1].open), got[1].ticks) == (11.5, 1)
    assert (float(got[2].open), got[2].ticks) == (13.0, 1)
