"""Exits of live trades: hand-computed paths, and a stream whose files land out of order against a plain search."""

from __future__ import annotations

from tests.compare import assert_same
from tests.test_properties import run_in_two_parts
from tidemark.plans.common import Inputs
from tidemark.plans import warehouse
from tidemark.sources import messages as msg
from tidemark.streaming import exits
from tidemark.streaming import signals as live


def test_first_update_that_touches_a_level_ends_a_trade(spark):
    """Hourly trades of three candles at minute 60; buys at 100 aim at 110 and stop at 95."""
    intervals = spark.createDataFrame([(3, 3600)], "interval_id long, seconds int")
    # symbol, side, profit, loss: price updates as (msg, received, open minute, high, low, close, closed)
    cases = {
        1: ("BUY", 110.0, 95.0, [(1, 70, 60, 111, 99, 105, False), (2, 69, 60, 104, 94, 96, False)], ("LOSS", 95.0, 2)),  # received first
        2: ("BUY", 110.0, 95.0, [(1, 70, 60, 111, 94, 100, False)], ("LOSS", 95.0, 1)),  # both levels
        3: ("SELL", 90.0, 105.0, [(4, 80, 120, 101, 90, 91, False), (3, 80, 120, 101, 89, 91, False)], ("WIN", 90.0, 3)),  # tie: lower message id
        4: ("BUY", 110.0, 95.0, [(1, 200, 180, 101, 99, 100, False), (2, 240, 180, 102, 99, 101, True), (3, 250, 180, 102, 99, 101, True)], ("EXPIRED", 101.0, 2)),
        5: ("BUY", 110.0, 95.0, [(1, 70, 0, 120, 90, 100, True), (2, 300, 240, 120, 90, 100, True)], None),  # before and after its candles
        6: ("BUY", 110.0, 95.0, [(1, 120, 60, 101, 99, 100, True)], None),
    }
    trades = spark.createDataFrame([(s, 3, 60, side, 100.0, p, l) for s, (side, p, l, *_) in cases.items()],
                                   "symbol_id long, interval_id long, t long, signal_type string, entry_price double, take_profit_price double, stop_loss_price double")
    updates = spark.createDataFrame([(s, 3, *u) for s, case in cases.items() for u in case[3]],
                                    "symbol_id long, interval_id long, msg_id long, r long, o long, high_price long, low_price long, close_price long, closed boolean")
    found = exits.first_exits(trades.selectExpr("*", "timestamp_seconds(60 * t) signal_time"),
                              updates.selectExpr("*", "timestamp_seconds(60 * r) received_at", "timestamp_seconds(60 * o) open_time"), intervals, horizon=3)
    assert {r.symbol_id: r.hit and (r.hit.result_status, r.hit.exit_price, r.hit.exit_msg_id) for r in found.collect()} == {s: c[4] for s, c in cases.items()}


def test_exits_of_files_out_of_order_equal_a_plain_search(spark, sf001, tmp_path):
    inp = Inputs(spark, sf001)
    out = str(tmp_path / "out")
    run_in_two_parts(spark, sf001, tmp_path, lambda s: exits.exit_stream(s, inp, out, f"{out}/_checkpoint"))
    got = exits.trade_exits(spark, out).toPandas()

    seconds = {r.interval_id: r.seconds for r in inp.bar_interval.collect()}
    updates: dict = {}
    for u in sorted(msg.decode_messages(warehouse.classified(inp)).collect(), key=lambda u: (u.received_at, u.msg_id)):
        updates.setdefault((u.symbol_id, u.interval_id), []).append(u)
    expected = {}
    for t in live.stream_signals(spark, sf001).where("signal_type != 'SIDEWAY'").collect():
        sign = 1 if t.signal_type == "BUY" else -1
        exit_ = ("PENDING", None, None)
        for u in updates.get((t.symbol_id, t.interval_id), ()):
            step = (u.open_time - t.signal_time).total_seconds() / seconds[t.interval_id]
            if not 0 <= step < 12:
                continue
            best, worst = (float(u.high_price), float(u.low_price))[::sign]
            if sign * worst <= sign * t.stop_loss_price:
                exit_ = "LOSS", t.stop_loss_price, u.msg_id
            elif sign * best >= sign * t.take_profit_price:
                exit_ = "WIN", t.take_profit_price, u.msg_id
            elif u.closed and step == 11:
                exit_ = "EXPIRED", float(u.close_price), u.msg_id
            else:
                continue
            break
        expected[t.symbol_id, t.interval_id, t.signal_time] = exit_
    found = {(r.symbol_id, r.interval_id, r.signal_time.to_pydatetime()): (r.result_status, None if r.result_status == "PENDING" else r.exit_price, None if r.result_status == "PENDING" else r.exit_msg_id)
             for r in got.itertuples()}
    assert found == expected and {"WIN", "LOSS", "PENDING"} <= {e[0] for e in expected.values()}

    once = exits.stream_trade_exits(spark, sf001, str(tmp_path / "again"))
    assert_same(once, got)
    assert_same(exits.stream_trade_exits(spark, sf001, str(tmp_path / "again")), got)
