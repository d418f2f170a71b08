"""Whole-pipeline runs checked against the single-stage jobs they compose."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from tests.compare import assert_same
from tidemark.plans import research, signals
from tidemark.plans.warehouse import Inputs, full_history_frame


def test_catalog_variant_reproduces_signal_job(spark, sf0001):
    root = str(Path(sf0001).parent / "sf0.1")
    out = research.reweight_validation(spark, root).orderBy("fold").collect()
    assert out and all(r.train_trades > 0 for r in out)
    sig = signals.signal_generate(spark, root).where(F.col("signal_type").isin("BUY", "SELL"))
    for r in out:
        start = F.lit(r.test_start).cast("timestamp")
        window = (F.col("signal_time") >= start) & (F.col("signal_time") < start + F.expr("INTERVAL 5 DAYS"))
        assert sig.where(window).count() == r.catalog_signals


def test_scheduled_run_is_repeatable(spark, sf001, tmp_path):
    folder = str(tmp_path / "run")
    first = research.scheduled_strategy_run(spark, sf001, folder).toPandas()
    bars = full_history_frame(Inputs(spark, sf001)).groupBy("symbol_id", "interval_id").count().toPandas()
    merged = first.merge(bars, on=["symbol_id", "interval_id"])
    assert (merged["bars_scored"] == merged["count"]).all()
    again = research.scheduled_strategy_run(spark, sf001, folder)
    assert_same(again.drop("stored_settled"), first.drop(columns=["stored_settled"]))
    assert first["stored_settled"].sum() > 0
    assert again.agg(F.sum("stored_settled")).first()[0] == 0
    results = spark.read.parquet(folder + "/fact_prediction_result")
    assert results.count() == results.select("signal_id").distinct().count()
