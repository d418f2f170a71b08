"""Laws the jobs must keep: partitions of the input, stable keys, no look-ahead, reruns, restarts."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tidemark.operators import indicators as ind
from tidemark.plans import indicators as ind_plans
from tidemark.plans import warehouse
from tidemark.sources import messages as msg
from tidemark.sources.tables import read_table
from tidemark.streaming import jobs

TABLES = ("market_symbol", "bar_interval", "kline_bar", "kline_update", "metric_rule", "metric_value",
          "trade_signal", "trade_result", "news_article", "news_tag", "news_source", "sentiment_lexicon")


def linked_root(src: str, dst: Path, skip=()) -> str:
    """A table folder that reuses the source files except the ones the test rewrites."""
    dst.mkdir(parents=True, exist_ok=True)
    for t in TABLES:
        if t not in skip:
            os.symlink(Path(src) / f"{t}.parquet", dst / f"{t}.parquet")
    return str(dst)


def test_decode_and_quarantine_partition_the_messages(spark, sf001):
    c = warehouse.classified(warehouse.Inputs(spark, sf001))
    good = msg.decode_messages(c).select("msg_id")
    bad = msg.quarantine_messages(c)
    assert bad.where(F.length("reason") == 0).count() == 0
    assert good.join(bad, "msg_id").count() == 0
    all_ids = read_table(spark, sf001, "kline_update").select("msg_id")
    assert good.unionByName(bad.select("msg_id")).exceptAll(all_ids).count() == 0
    assert all_ids.exceptAll(good.unionByName(bad.select("msg_id"))).count() == 0


def test_surrogate_key_is_stable_and_distinct(spark, sf001):
    full = warehouse.fact_surrogate_key(spark, sf001)
    assert full.select("fact_id").distinct().count() == full.count()
    part = (read_table(spark, sf001, "kline_bar").where("interval_id = 4").repartition(3)
            .select("symbol_id", "interval_id", "open_time",
                    warehouse.wh.fact_key("symbol_id", "interval_id", "open_time").alias("again")))
    j = full.join(part, ["symbol_id", "interval_id", "open_time"])
    assert j.count() == part.count() and j.where("fact_id <> again").count() == 0


def test_indicators_do_not_look_ahead(spark, sf001):
    bars = read_table(spark, sf001, "kline_bar")
    cut = bars.select(F.expr("percentile_approx(open_time, 0.7)")).first()[0]
    full = ind.indicator_frame(bars).where(F.col("open_time") < F.lit(cut))
    early = ind.indicator_frame(bars.where(F.col("open_time") < F.lit(cut)))
    assert_same(early, full.toPandas())


def test_indicators_ignore_input_order(spark, sf001):
    bars = read_table(spark, sf001, "kline_bar")
    shuffled = bars.repartition(7, F.rand(5))
    assert_same(ind.indicator_facts(ind.indicator_frame(shuffled)),
                ind.indicator_facts(ind.indicator_frame(bars)).toPandas())


def test_indicator_bounds(spark, sf001):
    w = ind.indicator_frame(read_table(spark, sf001, "kline_bar"))
    bad = w.where((F.col("rsi14") < 0) | (F.col("rsi14") > 100) | (F.col("stoch_rsi") < 0) | (F.col("stoch_rsi") > 1)
                  | (F.col("atr14") < 0) | F.isnan("ema200") | F.isnan("adx14"))
    assert bad.count() == 0


def test_chunked_ema_matches_exact(spark, sf001):
    bars = read_table(spark, sf001, "kline_bar")
    exact = ind_plans.indicator_ema(spark, sf001).select("symbol_id", "interval_id", "close_time",
                                                         F.col("ema20").alias("exact"))
    chunked = ind.ema_overlap_chunks(bars, period=20, chunk_bars=150, warmup_bars=400)
    j = chunked.join(exact, ["symbol_id", "interval_id", "close_time"])
    assert j.count() == bars.count()
    assert j.where(F.col("ema20").isNull() != F.col("exact").isNull()).count() == 0
    assert j.where(F.abs(F.col("ema20") - F.col("exact")) > 1e-6 * F.abs("exact")).count() == 0


def test_candle_append_reruns_append_nothing(spark, sf001, tmp_path):
    appended = warehouse.candle_idempotent_append(spark, sf001)
    assert appended.count() > 0
    root = linked_root(sf001, tmp_path / "after", skip=("kline_bar",))
    stored = read_table(spark, sf001, "kline_bar")
    extra = appended.withColumn("kline_id", F.lit(-1).cast("long") - F.monotonically_increasing_id())
    stored.unionByName(extra.select(*stored.columns)).write.parquet(root + "/kline_bar.parquet")
    assert warehouse.candle_idempotent_append(spark, root).count() == 0
    assert warehouse.candle_replay_backfill(spark, root).count() == 0


def test_overlapping_replays_store_each_key_once(spark, sf001, tmp_path):
    inp = warehouse.Inputs(spark, sf001)
    store = str(tmp_path / "store")
    times = read_table(spark, sf001, "kline_update").select(
        F.expr("percentile_approx(received_at, array(0.3, 0.6))")).first()[0]
    msgs = inp.kline_update
    first = msgs.where(F.col("received_at") < F.lit(times[1]))
    second = msgs.where(F.col("received_at") >= F.lit(times[0]))
    warehouse.append_closed_candles(inp, first, store)
    warehouse.append_closed_candles(inp, second, store)
    stored = spark.read.parquet(store)
    assert stored.count() == stored.select(*warehouse.wh.CANDLE_KEY).distinct().count()
    assert_same(stored.select(*warehouse.CANDLE_OUT), warehouse.candle_idempotent_append(spark, sf001).toPandas())


def test_archive_rerun_moves_nothing(spark, sf001, tmp_path):
    folder = str(tmp_path / "archive")
    once = warehouse.kline_archive(spark, sf001, folder=folder)
    first = once.toPandas()
    twice = warehouse.kline_archive(spark, sf001, folder=folder)
    assert_same(twice, first)
    assert spark.read.parquet(folder + "/kline_history").count() == (first["tier"] == "history").sum()


def split_messages(spark, src: str, folder: Path, parts: int) -> list[str]:
    msgs = read_table(spark, src, "kline_update").orderBy("received_at", "msg_id").toPandas()
    folder.mkdir(parents=True)
    names = []
    for i in range(parts):
        chunk = msgs.iloc[i * len(msgs) // parts:(i + 1) * len(msgs) // parts]
        name = f"part-{i:03d}.parquet"
        tmp = folder / "tmp" / name
        spark.createDataFrame(chunk, jobs.MESSAGES).coalesce(1).write.parquet(str(tmp))
        (folder / "staging").mkdir(exist_ok=True)
        next(tmp.glob("part-*.parquet")).rename(folder / "staging" / name)
        names.append(name)
    return names


def test_stream_ingest_restart_equals_batch(spark, sf001, tmp_path):
    inp = warehouse.Inputs(spark, sf001)
    staging = tmp_path / "landing"
    names = split_messages(spark, sf001, staging, 4)
    live = staging / "live"
    live.mkdir()
    out = tmp_path / "out"
    for step in (names[2:], names[:2]):
        for n in step:
            (staging / "staging" / n).rename(live / n)
        q = jobs.ingest_candles(jobs.landed_stream(spark, str(live), "*.parquet", jobs.MESSAGES, 1), inp.market_symbol,
                                inp.bar_interval, inp.kline_bar, str(out / "store"), str(out / "quarantine"),
                                str(out / "checkpoint"))
        jobs.run_to_end(q)
    got = jobs.ingested_candles(spark, str(out / "store"))
    assert_same(got, warehouse.candle_idempotent_append(spark, sf001).toPandas())
    quarantined = spark.read.parquet(str(out / "quarantine"))
    assert quarantined.count() == quarantined.select("msg_id").distinct().count()


def test_stream_indicators_restart_equal_batch(spark, sf001, tmp_path):
    inp = warehouse.Inputs(spark, sf001)
    history = warehouse.full_history_frame(inp).select(*jobs.CANDLES.fieldNames())
    cut = history.select(F.expr("percentile_approx(close_time, 0.5)")).first()[0]
    landed = tmp_path / "candles"
    out = tmp_path / "facts"
    for part, cond in (("a", F.col("close_time") <= F.lit(cut)), ("b", F.col("close_time") > F.lit(cut))):
        history.where(cond).write.parquet(str(landed / f"part={part}"))
        src = spark.readStream.schema(jobs.CANDLES).parquet(str(landed))
        jobs.run_to_end(jobs.stream_indicator_facts(src, str(out / "table"), str(out / "checkpoint")))
    got = spark.read.schema(jobs.FACTS).parquet(str(out / "table"))
    expected = ind.indicator_facts(ind.indicator_frame(history))
    assert_same(got, expected.toPandas(), rtol=1e-9)


def test_stored_facts_pivot_back_to_the_feature_frame(spark, sf001):
    bars = read_table(spark, sf001, "kline_bar")
    wide = ind.indicator_frame(bars)
    served = ind.features_from_facts(ind.indicator_facts(wide), bars)
    assert_same(served, wide.drop("open_time").toPandas())


def test_warehouse_write_keeps_rows_and_fills_audit_time(spark, sf001):
    stored = read_table(spark, sf001, "metric_value")
    written = warehouse.warehouse_write(spark, sf001)
    assert written.count() == stored.count()
    assert written.where(F.col("created_at").isNull()).count() == 0
    kept = stored.where(F.col("created_at").isNotNull()).select("value_id", "created_at")
    j = kept.join(written.select("value_id", F.col("created_at").alias("w")), "value_id")
    assert j.count() == kept.count() and j.where("created_at <> w").count() == 0
    same = stored.drop("created_at").exceptAll(written.drop("created_at"))
    assert same.count() == 0


def test_quarantine_job_is_the_complement_of_decode(spark, sf001):
    bad = warehouse.candle_quarantine(spark, sf001)
    good = warehouse.candle_decode(spark, sf001)
    total = read_table(spark, sf001, "kline_update").count()
    assert bad.count() + good.count() == total
    assert bad.where(F.col("reason").isNull() | (F.length("reason") == 0)).count() == 0


def run_in_two_parts(spark, sf001, tmp_path, start_query):
    """Land the messages in four files, the later half first; stream it, restart from the checkpoint, stream the rest."""
    staging = tmp_path / "landing"
    names = split_messages(spark, sf001, staging, 4)
    live = staging / "live"
    live.mkdir()
    for step in (names[2:], names[:2]):
        for n in step:
            (staging / "staging" / n).rename(live / n)
        jobs.run_to_end(start_query(jobs.landed_stream(spark, str(live), "*.parquet", jobs.MESSAGES, 1)))


def test_stream_dedup_restart_equals_single_pass(spark, sf001, tmp_path):
    out = tmp_path / "dedup"
    run_in_two_parts(spark, sf001, tmp_path, lambda s: jobs.dedup_messages(s, str(out / "t"), str(out / "ck")))
    got = jobs.first_messages(spark, str(out / "t"))
    assert_same(got, jobs.stream_dedup(spark, sf001).toPandas())
    assert got.count() == got.select("payload").distinct().count()


def test_stream_live_candles_restart_equals_single_pass(spark, sf001, tmp_path):
    inp = warehouse.Inputs(spark, sf001)
    out = tmp_path / "live"
    run_in_two_parts(spark, sf001, tmp_path, lambda s: jobs.live_candles(
        s, inp.market_symbol, inp.bar_interval, str(out / "t"), str(out / "ck")))
    got = jobs.live_candle_view(spark, str(out / "t"))
    assert_same(got, jobs.stream_live_candles(spark, sf001).toPandas())


def test_recompute_replaces_only_changed_series(spark, sf001, tmp_path):
    from tidemark.plans import indicators as plans

    # messages of one coin only, so the other coins' series receive no new candles
    root = linked_root(sf001, tmp_path / "one_coin", skip=("kline_update",))
    name = read_table(spark, sf001, "market_symbol").where("symbol_id = 1").first().symbol_name
    read_table(spark, sf001, "kline_update").where(F.col("payload").contains(f'"{name}"')) \
        .write.parquet(root + "/kline_update.parquet")
    folder = str(tmp_path / "wh")
    before = plans.indicator_facts(spark, root, folder).toPandas()
    table = Path(folder) / "fact_indicator"
    stamps = {p: p.stat().st_mtime_ns for p in table.rglob("*.parquet")}
    recomputed = plans.indicator_recompute(spark, root, folder)
    changed = {(r.symbol_id, r.interval_id) for r in recomputed.select("symbol_id", "interval_id").distinct().collect()}
    assert changed
    after = spark.read.parquet(str(table))
    assert after.count() == after.select("symbol_id", "interval_id", "type_id", "timestamp").distinct().count()
    kept = [p for p in stamps if p.exists()]
    for p in kept:
        part = {k: int(v) for k, v in (seg.split("=") for seg in p.parts if "=" in seg)}
        assert (part["symbol_id"], part["interval_id"]) not in changed
        assert p.stat().st_mtime_ns == stamps[p]
    untouched = before[[(s, i) not in changed for s, i in zip(before.symbol_id, before.interval_id)]]
    assert len(kept) > 0 and len(untouched) > 0


def test_signal_rerun_after_rule_change_keeps_one_row_per_bar(spark, sf001, tmp_path):
    from tidemark.plans import signals as plans

    folder = str(tmp_path / "sig")
    first = plans.signal_generate(spark, sf001, folder).toPandas()
    n = len(first)
    root = linked_root(sf001, tmp_path / "changed", skip=("metric_rule",))
    rules = read_table(spark, sf001, "metric_rule")
    flipped = rules.withColumn("side", F.when(F.col("side") == "BUY", "SELL").otherwise("BUY"))
    flipped.write.parquet(root + "/metric_rule.parquet")
    second = plans.signal_generate(spark, root, folder)
    assert second.count() == n
    assert second.select("symbol_id", "interval_id", "signal_time").distinct().count() == n
    changed = second.toPandas().merge(first, on=["symbol_id", "interval_id", "signal_time"])
    assert (changed["signal_type_x"] != changed["signal_type_y"]).any()


def test_news_ingest_rerun_with_recrawls_adds_nothing(spark, sf001, tmp_path):
    from tidemark.plans import news

    folder = str(tmp_path / "news")
    first = news.news_ingest(spark, sf001, folder).toPandas()
    layers = ("news_fact", "news_coin_fact", "news_sentiment_weighted_fact")
    counts = {t: spark.read.parquet(f"{folder}/{t}").count() for t in layers}
    # made-up re-crawls: the same URLs crawled again later under new ids
    root = linked_root(sf001, tmp_path / "recrawl", skip=("news_article",))
    art = read_table(spark, sf001, "news_article")
    again = art.limit(25).withColumn("article_id", F.col("article_id") + 10_000_000) \
        .withColumn("crawled_at", F.col("crawled_at") + F.expr("INTERVAL 3 DAYS"))
    art.unionByName(again).write.parquet(root + "/news_article.parquet")
    second = news.news_ingest(spark, root, folder)
    assert {t: spark.read.parquet(f"{folder}/{t}").count() for t in layers} == counts
    assert_same(second, first)
