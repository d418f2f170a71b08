"""News jobs: articles to per-coin sentiment windows, and their uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import events
from tidemark.operators import news as nw
from tidemark.operators import tone
from tidemark.operators import warehouse as wh
from tidemark.plans.common import Inputs, read_back

ARTICLE_COLUMNS = ["article_id", "url", "title", "published_at", "crawled_at", "view_number", "sentiment_score",
                   "tag_id"]
WEIGHT_COLUMNS = ["news_id", "symbol_id", "event_time", "raw_sentiment", "sentiment_label", "confidence",
                  "tag_weight", "weighted_score", "final_score"]
WINDOW_COLUMNS = ["symbol_id", "window_start", "window_end", "news_count", "sentiment"]


def articles(inp: Inputs) -> DataFrame:
    return nw.dedup_articles(inp.news_article)


def coin_map(inp: Inputs, arts: DataFrame | None = None) -> DataFrame:
    return nw.news_coin_map(articles(inp) if arts is None else arts, inp.market_symbol, inp.news_source)


def weighted_frame(inp: Inputs) -> DataFrame:
    arts = articles(inp)
    return nw.sentiment_weight(coin_map(inp, arts), arts, inp.news_tag)


def windows_frame(inp: Inputs) -> DataFrame:
    return nw.sentiment_window(weighted_frame(inp))


def news_extract(spark: SparkSession, root: str) -> DataFrame:
    return nw.news_extract(Inputs(spark, root).pages)


def news_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One article per URL, appended to the article table only for URLs not stored yet."""
    inp = Inputs(spark, root)
    path = inp.folder("news_dedup") + "/news_fact"
    out = wh.idempotent_append(spark, inp.news_article, path, ["url"], ["crawled_at", "article_id"])
    return out.select(*ARTICLE_COLUMNS)


def news_tagging(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return nw.news_tagging(articles(inp), inp.news_tag)


def news_lexicon_sentiment(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return nw.lexicon_sentiment(articles(inp), inp.sentiment_lexicon)


def news_coin_map(spark: SparkSession, root: str) -> DataFrame:
    return coin_map(Inputs(spark, root))


def sentiment_label(spark: SparkSession, root: str) -> DataFrame:
    a = articles(Inputs(spark, root))
    return a.select("article_id", F.col("sentiment_score").alias("raw_sentiment"),
                    nw.sentiment_label("sentiment_score").alias("sentiment_label"))


def sentiment_weight(spark: SparkSession, root: str) -> DataFrame:
    """Weighted article-coin sentiment, written keyed by article and symbol."""
    inp = Inputs(spark, root)
    out = weighted_frame(inp).select(*WEIGHT_COLUMNS)
    path = inp.folder("sentiment_weight") + "/news_sentiment_weighted_fact"
    wh.idempotent_append(spark, out, path, ["news_id", "symbol_id"])
    return read_back(spark, path, out, WEIGHT_COLUMNS)


def sentiment_window(spark: SparkSession, root: str) -> DataFrame:
    """Per-coin two-hour sentiment windows, written keyed by symbol and window start."""
    inp = Inputs(spark, root)
    out = windows_frame(inp)
    path = inp.folder("sentiment_window") + "/news_sentiment_agg_fact"
    wh.idempotent_append(spark, out, path, ["symbol_id", "window_start"])
    return read_back(spark, path, out, WINDOW_COLUMNS)


def sentiment_asof_join(spark: SparkSession, root: str) -> DataFrame:
    """Latest finished sentiment window of the coin beside every candle."""
    inp = Inputs(spark, root)
    bars = inp.kline_bar.select("symbol_id", "interval_id", "close_time")
    return nw.sentiment_asof(bars, windows_frame(inp), "close_time")


def sentiment_lineage(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    w = weighted_frame(inp)
    urls = inp.news_article.select(F.col("article_id").alias("news_id"), "url")
    return (w.select("symbol_id", nw.window_start("event_time").alias("window_start"), "news_id", "final_score")
            .join(urls, "news_id", "left")
            .select("symbol_id", "window_start", "news_id", "url", "final_score"))


def rewrite_window_days(spark: SparkSession, weighted: DataFrame, touched: DataFrame, path: str) -> DataFrame:
    """Rebuild the window table's UTC days that hold a touched window (dynamic overwrite).

    ``touched`` has (symbol_id, window_start) of windows whose rows changed;
    the days they fall in are recomputed from ``weighted`` and replaced, and
    every other day of the table is left as it is.
    """
    day = nw.floor_time("window_start", 86400)
    days = touched.select(day.alias("_day")).distinct()
    rows = weighted.withColumn("_day", nw.floor_time(nw.window_start("event_time"), 86400)) \
        .join(days, "_day", "left_semi").drop("_day")
    windows = nw.sentiment_window(rows).checkpoint(eager=True)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    wh.write_partitioned_by_day(windows, path, "window_start", extra=())
    return windows


def news_ingest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Whole news job: dedup, coin map, weights and windows, each layer written idempotently.

    Articles, mappings and weighted rows are keyed and appended with an
    anti-join, so rerunning on the same input, or on input that only adds
    re-crawls, adds no rows.  Windows are rebuilt only for the days that
    received new weighted rows.  A batch of articles counts as done once its
    windows are written; the next run completes one that was interrupted.
    """
    inp = Inputs(spark, root)
    folder = folder or inp.folder("news_ingest")
    wh.idempotent_append(spark, inp.news_article, folder + "/news_fact", ["url"], ["crawled_at", "article_id"])
    pending, done = spark.read.parquet(folder + "/news_fact"), folder + "/news_done"
    if wh.exists(spark, done):
        pending = pending.join(spark.read.parquet(done), wh.BATCH, "left_anti")
    ids = pending.select(F.col("article_id").alias("news_id"))
    wh.idempotent_append(spark, coin_map(inp, pending), folder + "/news_coin_fact", ["news_id", "symbol_id"])
    mapping = spark.read.parquet(folder + "/news_coin_fact").join(ids, "news_id", "left_semi")
    weighted = nw.sentiment_weight(mapping, pending, inp.news_tag).select(*WEIGHT_COLUMNS)
    wh.idempotent_append(spark, weighted, folder + "/news_sentiment_weighted_fact", ["news_id", "symbol_id"])
    window_path = folder + "/news_sentiment_agg_fact"
    stored = spark.read.schema(weighted.schema).parquet(folder + "/news_sentiment_weighted_fact")
    touched = stored.join(ids, "news_id", "left_semi").select("symbol_id", nw.window_start("event_time").alias("window_start"))
    windows = rewrite_window_days(spark, stored, touched, window_path)
    pending.select(wh.BATCH).distinct().write.mode("append").parquet(done)
    return read_back(spark, window_path, windows.withColumn("day", F.current_date()), WINDOW_COLUMNS)


def sentiment_recompute(spark: SparkSession, root: str, weights: dict | None = None) -> DataFrame:
    """Windows rebuilt with replaced tag weights; only windows touching those tags change.

    Articles are read and mapped to coins once; both sets of weights apply to
    that mapping.  The weighted and window tables are partitioned by UTC day, and
    the rewrite replaces only the days that hold a changed window.
    """
    weights = {3: 2.0} if weights is None else weights
    inp = Inputs(spark, root)
    folder = inp.folder("sentiment_recompute")
    weighted_path, window_path = folder + "/news_sentiment_weighted_fact", folder + "/news_sentiment_agg_fact"
    arts = articles(inp)
    mapping = coin_map(inp, arts).checkpoint()
    arts = arts.select("article_id", "published_at", "sentiment_score", "tag_id").checkpoint()
    before = nw.sentiment_weight(mapping, arts, inp.news_tag)
    wh.write_partitioned_by_day(before, weighted_path, "event_time", extra=())
    wh.write_partitioned_by_day(nw.sentiment_window(before), window_path, "window_start", extra=())
    after = nw.sentiment_weight(mapping, arts, inp.news_tag, weights)
    touched = (after.where(F.col("tag_id").isin(list(weights)))
               .select("symbol_id", nw.window_start("event_time").alias("window_start")).distinct())
    days = touched.select(nw.floor_time("window_start", 86400).alias("_day")).distinct()
    changed_rows = after.withColumn("_day", nw.floor_time("event_time", 86400)).join(days, "_day", "left_semi") \
        .drop("_day").checkpoint(eager=True)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    wh.write_partitioned_by_day(changed_rows, weighted_path, "event_time", extra=())
    rewrite_window_days(spark, after, touched, window_path)
    stored = spark.read.schema(nw.sentiment_window(after).withColumn("day", F.current_date()).schema) \
        .parquet(window_path).select(*WINDOW_COLUMNS)
    flag = touched.withColumn("changed", F.lit(True))
    return stored.join(flag, ["symbol_id", "window_start"], "left") \
        .withColumn("changed", F.coalesce("changed", F.lit(False)))


def sentiment_price_relation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of window sentiment with the next two-hour candle's return."""
    inp = Inputs(spark, root)
    w = windows_frame(inp)
    bars = inp.kline_bar.where(F.col("interval_id") == 4).select(
        "symbol_id", F.col("open_time").alias("window_end"),
        (F.col("close_price").cast("double") / F.col("open_price").cast("double") - F.lit(1.0)).alias("fwd"))
    j = w.join(bars, ["symbol_id", "window_end"])
    g = j.groupBy("symbol_id").agg(F.count(F.lit(1)).alias("pairs"), F.corr("sentiment", "fwd").alias("_c"),
                                   F.var_pop("sentiment").alias("_vs"), F.var_pop("fwd").alias("_vr"))
    ok = (F.col("pairs") >= 3) & (F.col("_vs") > 0) & (F.col("_vr") > 0)
    return g.select("symbol_id", "pairs", F.when(ok, F.col("_c")).alias("correlation"))


def symbol_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Per-coin status: latest 15m candle, latest stored signal and latest sentiment window."""
    inp = Inputs(spark, root)
    bar = (inp.kline_bar.where(F.col("interval_id") == 1).groupBy("symbol_id")
           .agg(F.max_by(F.struct("close_price", "close_time"), "open_time").alias("b")))
    sig = (inp.trade_signal.groupBy("symbol_id")
           .agg(F.max_by(F.struct("signal_type", "signal_time"),
                         F.struct("signal_time", "interval_id", "signal_id")).alias("s")))
    win = (windows_frame(inp).groupBy("symbol_id")
           .agg(F.max_by(F.struct("sentiment", "window_start"), "window_start").alias("w")))
    return (inp.market_symbol.select("symbol_id", "symbol_name")
            .join(bar, "symbol_id", "left").join(sig, "symbol_id", "left").join(win, "symbol_id", "left")
            .select("symbol_id", "symbol_name", F.col("b.close_price").alias("last_close"),
                    F.col("b.close_time").alias("last_close_time"), F.col("s.signal_type").alias("last_signal_type"),
                    F.col("s.signal_time").alias("last_signal_time"), F.col("w.sentiment").alias("sentiment"),
                    F.col("w.window_start").alias("sentiment_window_start")))


def news_event_study(spark: SparkSession, root: str) -> DataFrame:
    """How strongly coins move in the hours after news of each category, beside their usual moves."""
    inp = Inputs(spark, root)
    finest = inp.kline_bar.where("interval_id = 1")
    return events.news_event_study(weighted_frame(inp), inp.news_tag, finest)


def sentiment_model_score(spark: SparkSession, root: str) -> DataFrame:
    """Tone of every crawled article by a text model learned from labelled extracts."""
    inp = Inputs(spark, root)
    texts = inp.news_article.select("article_id", F.concat_ws(" ", "title", "body").alias("text"))
    return tone.tone_scores(texts, tone.fit_tone(inp.news_label), "article_id")
