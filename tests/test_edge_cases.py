"""Hand-computed cases at the edges of validation, scoring, archiving and streaming."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.operators import indicators as ind
from tidemark.operators import signals as sg
from tidemark.sources import messages as msg
from tidemark.streaming import jobs

CANDLE = {"symbol": "AAUSDT", "interval": "1h", "open_time": 1735689600000, "open": "1", "high": "2", "low": "1",
          "close": "2", "volume": "3", "closed": True}


def test_edge_is_exact_in_decimals(spark):
    scores = spark.createDataFrame([(Decimal("2.05"), Decimal("1.05"), Decimal("4"))],
                                   "buy_score decimal(25,6), sell_score decimal(25,6), max_score decimal(25,6)")
    row = sg.edge_confidence(scores).select("edge", sg.guard_weak_edge().alias("weak"), "buy_score", "sell_score")
    found = row.select("edge", "weak", sg.market_bias(row).alias("bias")).first()
    assert (found.edge, found.weak, found.bias) == (1.0, False, "BULLISH")


def test_payload_is_one_json_object(spark):
    good = json.dumps(CANDLE)
    payloads = [good, " " + good + " ", good + " xyz", good + good, good + ',"p":2', "[" + good + "]", "", "{", None,
                json.dumps(CANDLE | {"close": "2\n"}), json.dumps(CANDLE | {"symbol": "AAUSDT\n"})]
    rows = [(i, 0, dt.datetime(2025, 1, 1), p) for i, p in enumerate(payloads)]
    symbols = spark.createDataFrame([(1, "AAUSDT")], "symbol_id long, symbol_name string")
    intervals = spark.createDataFrame([(3, "1h", 3600)], "interval_id long, interval_name string, seconds int")
    frame = spark.createDataFrame(rows, msg.MESSAGE_SCHEMA)
    valid = {r.msg_id for r in msg.classify_messages(frame, symbols, intervals).where("reason is null").collect()}
    assert valid == {0, 1}
    assert [r.symbol_name for r in msg.symbol_candidates(frame).collect()] == ["AAUSDT"]


def test_stream_reads_a_table_as_file_or_folder(spark, tmp_path):
    rows = spark.range(20).select(F.col("id").alias("msg_id"))
    rows.repartition(3).write.parquet(str(tmp_path / "many" / "t.parquet"))
    rows.coalesce(1).write.parquet(str(tmp_path / "one"))
    part = next((tmp_path / "one").glob("part-*.parquet"))
    (tmp_path / "single").mkdir()
    (tmp_path / "single" / "t.parquet").write_bytes(part.read_bytes())
    for folder in ("many", "single"):
        stream = jobs.landed_stream(spark, str(tmp_path / folder), "t.parquet", rows.schema)
        out = str(tmp_path / f"out-{folder}")
        jobs.run_to_end(stream.writeStream.format("parquet").option("checkpointLocation", out + "-state").trigger(availableNow=True).start(out))
        assert spark.read.parquet(out).count() == 20


def test_stream_indicators_keep_series_of_many_batches(spark, tmp_path):
    start = dt.datetime(2025, 1, 1)
    rows = [(1, 3, start + dt.timedelta(hours=i), start + dt.timedelta(hours=i + 1), *[Decimal(100 + i % 7)] * 4, Decimal(1)) for i in range(300)]
    spark.createDataFrame(rows, jobs.CANDLES).orderBy(F.rand(1)).repartition(4).write.parquet(str(tmp_path / "in"))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        stream = spark.readStream.schema(jobs.CANDLES).parquet(str(tmp_path / "in"))
        jobs.run_to_end(jobs.stream_indicator_facts(stream, str(tmp_path / "out"), str(tmp_path / "state")))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    found = spark.read.schema(jobs.FACTS).parquet(str(tmp_path / "out"))
    assert found.select("timestamp").distinct().count() == 300


def test_late_candle_recomputes_its_series(spark, tmp_path):
    start = dt.datetime(2025, 1, 1)
    rows = [(1, 3, start + dt.timedelta(hours=i), start + dt.timedelta(hours=i + 1), *[Decimal(100 + i % 7)] * 4, Decimal(1)) for i in range(40)]
    for part in (rows[:20] + rows[21:], rows[20:21]):
        spark.createDataFrame(part, jobs.CANDLES).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(jobs.CANDLES).parquet(str(tmp_path / "in"))
        jobs.run_to_end(jobs.stream_indicator_facts(stream, str(tmp_path / "out"), str(tmp_path / "state")))
    candles = spark.read.schema(jobs.CANDLES).parquet(str(tmp_path / "in"))
    order = ["timestamp", "type_id"]
    found = jobs.indicator_view(spark, str(tmp_path / "out"), candles).orderBy(*order).collect()
    assert len(found) == 800 and found == ind.indicator_facts(ind.indicator_frame(candles)).orderBy(*order).collect()
