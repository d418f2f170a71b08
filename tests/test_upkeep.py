"""Jobs that keep tables current: gap repair, feature store, dimensions and live signals, on reruns, restarts and late files."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.test_properties import run_in_two_parts
from tidemark.functions.columns import SERIES
from tidemark.operators import gaps
from tidemark.operators import metrics as mt
from tidemark.operators import signals as sg
from tidemark.operators.indicators import indicator_frame
from tidemark.plans import upkeep, warehouse
from tidemark.plans.common import Inputs
from tidemark.sources import messages as msg
from tidemark.streaming import jobs
from tidemark.streaming import signals as live

CANDLE = "symbol_id long, interval_id long, open_time timestamp, open_price decimal(20,10), high_price decimal(20,10), low_price decimal(20,10), close_price decimal(20,10), volume decimal(38,18)"


@pytest.fixture(scope="module")
def history_values(spark, sf001):
    """Rule values over the whole candle history, without a stored table."""
    inp = Inputs(spark, sf001)
    return mt.evaluate_rules(indicator_frame(warehouse.full_history_frame(inp)), inp.rules).checkpoint()


def test_gaps_of_hand_made_series(spark):
    """An hourly series without 02:00, 03:00 and 04:00; quarter hours cover 02:00 whole and 03:00 in part."""
    def bar(interval, minute, price, volume=1):
        return spark.sql(f"select 7L, {interval}L, timestamp_seconds({60 * minute}), {price}, {price} + 1, {price} - 1, {price} + 0.5, {volume}").toDF(
            *[c.split()[0] for c in CANDLE.split(", ")])

    rows = [bar(3, 60, 10), bar(3, 300, 20), *[bar(1, 120 + 15 * k, 30 + k, k) for k in range(7)]]
    bars = rows[0]
    for r in rows[1:]:
        bars = bars.union(r)
    bars = bars.select(*[F.col(c.split()[0]).cast(c.split()[1]) for c in CANDLE.split(", ")])
    intervals = spark.createDataFrame([(1, 900), (3, 3600)], "interval_id long, seconds int")
    found = {r.minute: r for r in gaps.repaired_candles(bars, intervals).withColumn("minute", (F.unix_seconds("open_time") / 60).cast("int")).collect()}
    assert {m: r.status for m, r in found.items()} == {120: "REBUILT", 180: "MISSING", 240: "MISSING"}
    r = found[120]
    assert [float(x) for x in (r.open_price, r.high_price, r.low_price, r.close_price, r.volume)] == [30, 34, 29, 33.5, 6]
    assert found[180].close_price is None


def test_gap_repair_rerun_returns_only_missing(spark, sf001, tmp_path):
    first = upkeep.candle_gap_repair(spark, sf001, str(tmp_path)).checkpoint()
    history = warehouse.candle_full_history(spark, sf001)
    assert first.join(history, ["symbol_id", "interval_id", "open_time"], "left_semi").count() == 0
    expected = {}
    seconds = {r.interval_id: r.seconds for r in Inputs(spark, sf001).bar_interval.collect()}
    held: dict = {}
    for r in history.select(*SERIES, F.unix_seconds("open_time").alias("t")).collect():
        held.setdefault((r.symbol_id, r.interval_id), set()).add(r.t)
    for (symbol, interval), times in held.items():
        step = seconds[interval]
        for t in range(min(times), max(times), step):
            if t not in times:
                whole = interval != 1 and all(x in held.get((symbol, 1), ()) for x in range(t, t + step, 900))
                expected[symbol, interval, t] = "REBUILT" if whole else "MISSING"
    assert {(r.symbol_id, r.interval_id, r.t): r.status for r in first.withColumn("t", F.unix_seconds("open_time")).collect()} == expected
    assert set(expected.values()) == {"REBUILT", "MISSING"}
    again = upkeep.candle_gap_repair(spark, sf001, str(tmp_path))
    assert_same(again, first.where("status = 'MISSING'").toPandas())


def test_feature_store_refresh_reaches_the_whole_history_and_rests(spark, sf001, tmp_path, history_values):
    inp = Inputs(spark, sf001)
    before = mt.evaluate_rules(inp.wide, inp.rules).checkpoint()
    changes = upkeep.feature_store_refresh(spark, sf001, str(tmp_path)).checkpoint()
    key = ["symbol_id", "interval_id", "calculating_at", "metric_id"]
    applied = (before.join(changes.select(*key), key, "left_anti").unionByName(changes.select(*key, F.col("new_value").alias("metric_value"))))
    assert_same(applied, history_values.toPandas())
    wrong = changes.join(before, key, "left").where(~F.col("old_value").eqNullSafe(F.col("metric_value")) | (F.col("old_value").isNull() != (F.col("change") == "ADDED")))
    assert changes.count() > 0 and wrong.count() == 0
    assert upkeep.feature_store_refresh(spark, sf001, str(tmp_path)).count() == 0


def test_names_extend_dimensions_once(spark, sf001):
    rows = upkeep.dim_upsert_names(spark, sf001).collect()
    old = {r.interval_name: r.interval_id for r in Inputs(spark, sf001).bar_interval.collect()}
    names = {json.loads(r.payload).get("interval") for r in Inputs(spark, sf001).kline_update.where("payload like '{%}'").collect() if r.payload.count('"') % 2 == 0}
    fresh = sorted(n for n in names if isinstance(n, str) and n[:-1].isdigit() and n[0] != "0" and n[-1] in "mhd" and n not in old)
    assert {(r.name, r.id) for r in rows if r.dimension == "interval"} == set(old.items()) | {(n, max(old.values()) + 1 + k) for k, n in enumerate(fresh)}
    types = [r for r in rows if r.dimension == "indicator_type"]
    assert sum(not r.is_new for r in types) == 20 and sorted(r.id for r in types) == list(range(1, len(types) + 1))


def test_live_signals_match_batch_when_files_land_out_of_order(spark, sf001, tmp_path, history_values):
    inp = Inputs(spark, sf001)
    out = str(tmp_path / "out")
    run_in_two_parts(spark, sf001, tmp_path, lambda s: live.signal_stream(s, inp, out, f"{out}/_checkpoint"))
    got = live.stored_signals(spark, out)
    new = warehouse.closed_stream_candles(inp).select(*SERIES, F.col("close_time").alias("calculating_at"))
    values = history_values.join(new, [*SERIES, "calculating_at"], "left_semi")
    expected = sg.signal_generate(sg.side_scores(values, inp.metric_rule, inp.rules), indicator_frame(warehouse.full_history_frame(inp)))
    assert got.count() > 0
    assert_same(got, expected.select(*live.COLUMNS).toPandas())


def test_stream_signals_goes_on_in_its_folder(spark, sf0001, tmp_path):
    first = live.stream_signals(spark, sf0001, str(tmp_path)).toPandas()
    assert_same(live.stream_signals(spark, sf0001, str(tmp_path)), first)


@pytest.mark.parametrize("stop_after", [0, 2])
def test_restarted_indicators_equal_an_unbroken_stream(spark, sf0001, stop_after):
    rows = live.indicator_stream_restart(spark, sf0001, stop_after).collect()
    counts = {(r.symbol_id, r.interval_id): r["count"] for r in warehouse.candle_full_history(spark, sf0001).groupBy(*SERIES).count().collect()}
    assert all(r.differing == 0 and r.rows_once == r.rows_restarted == counts[r.symbol_id, r.interval_id] for r in rows)
    assert len(rows) == 20 * len(counts) and 0 < sum(r.rows_before_stop for r in rows) < sum(r.rows_restarted for r in rows)


def test_texts_that_are_not_one_json_value_are_quarantined(spark, sf0001):
    """Made-up messages: a valid one, and the same followed by text that could close the parser's own wrapper."""
    inp = Inputs(spark, sf0001)
    good = next(r.payload for r in msg.quarantine_messages(warehouse.classified(inp).withColumn("reason", F.coalesce("reason", F.lit("ok")))).where("reason = 'ok'").take(1))
    texts = [good, f"  {good}\n", good + '],"q":[0', good + "]", good + ",1", good + ',"end"]', good[:-1], good + good, "[" + good + "]", "", None]
    rows = spark.createDataFrame([(i, 0, None, t) for i, t in enumerate(texts)], msg.MESSAGE_SCHEMA)
    assert [r.msg_id for r in msg.decode_messages(warehouse.classified(inp, rows)).orderBy("msg_id").collect()] == [0, 1]
