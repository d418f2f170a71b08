"""Costly steps run once, and long tables are written and read without moving or sorting them whole."""

from __future__ import annotations

import time
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter

from tidemark.operators import feature_store
from tidemark.plans import indicators, news, upkeep
from tidemark.plans.common import Inputs
from tidemark.streaming.state import SeriesState


def recorded(monkeypatch, module, name: str, argument: int) -> list:
    """Files behind one argument of every call of a function."""
    files, real = [], getattr(module, name)

    def call(*args, **kwargs):
        files.append(args[argument].inputFiles())
        return real(*args, **kwargs)
    monkeypatch.setattr(module, name, call)
    return files


def test_indicator_table_is_written_without_a_sort(spark, sf0001, monkeypatch):
    name, seen, real = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    before = spark.conf.get(name)

    def parquet(self, path, *args, **kwargs):
        seen.append(int(spark.conf.get(name)))
        return real(self, path, *args, **kwargs)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    assert indicators.indicator_facts(spark, sf0001).count() == 20 * Inputs(spark, sf0001).kline_bar.count()
    assert seen and min(seen) > 0 and spark.conf.get(name) == before


def test_sentiment_rebuild_maps_articles_once(spark, sf0001, monkeypatch):
    files = recorded(monkeypatch, news.nw, "sentiment_weight", 0)
    assert news.sentiment_recompute(spark, sf0001).count() > 0
    assert len(files) == 2 and not any("news_article" in f for call in files for f in call)


def test_stream_state_takes_many_candles_at_once():
    """Made-up prices: one call gives what single candles give, in far less time for each."""
    n, random = 200_000, np.random.default_rng(1)
    price = [Decimal(f"{x:.4f}") for x in 1000 + np.cumsum(random.normal(size=n)) * 0.1]
    at = pd.to_datetime(np.arange(n + 1) * 900, unit="s").astype("datetime64[ns]")
    bars = pd.DataFrame({"open_time": at[:-1], "close_time": at[1:], "high_price": price, "low_price": price, "close_price": price, "volume": price})
    saved, single = None, []
    for i in range(60):
        state = SeriesState(saved)
        single.append(state.advance(bars[i:i + 1]))
        saved = state.dump()
    start = time.process_time()
    many = SeriesState().advance(bars)
    assert time.process_time() - start < 2
    pd.testing.assert_frame_equal(many[:1200].reset_index(drop=True), pd.concat(single, ignore_index=True), rtol=1e-9)


def test_refresh_evaluates_rules_from_the_stored_table_and_completes_a_failed_run(spark, sf0001, tmp_path, monkeypatch):
    whole = upkeep.feature_store_refresh(spark, sf0001, str(tmp_path / "whole")).count()
    files = recorded(monkeypatch, feature_store, "rule_values", 0)
    folder, real, calls = str(tmp_path / "failed"), feature_store.rule_values, []

    def fails_second(*args):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("made up for the test")
        return real(*args)
    monkeypatch.setattr(feature_store, "rule_values", fails_second)
    with pytest.raises(RuntimeError):
        upkeep.feature_store_refresh(spark, sf0001, folder)
    assert upkeep.feature_store_refresh(spark, sf0001, folder).count() == whole > 0
    assert upkeep.feature_store_refresh(spark, sf0001, folder).count() == 0
    assert any("/fact_indicator/" in f for f in files[0])
