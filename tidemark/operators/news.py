"""News: extraction, dedup, tagging, lexicon scores, coin mapping and sentiment layers.

Tokens are letter runs of title and body.  Tags, the polarity lexicon and coin
aliases meet them in equi-joins whose strategy Spark picks from the size of the
lookup table; counts are aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import DEFAULT
from tidemark.functions.columns import add_seconds, clamp, floor_time
from tidemark.functions.text import element_text, letter_tokens, url_host

def news_extract(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", "url", element_text("html", "title").alias("title"),
                        element_text("html", "article").alias("body"))


def dedup_articles(articles: DataFrame) -> DataFrame:
    """One article per exact URL: earliest crawl, ties to the lowest id."""
    w = Window.partitionBy("url").orderBy("crawled_at", "article_id")
    return articles.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def with_tokens(articles: DataFrame) -> DataFrame:
    return articles.withColumn("tokens", letter_tokens(F.concat_ws(" ", F.col("title"), F.col("body"))))


def token_rows(articles: DataFrame) -> DataFrame:
    """One row for each token of an article, and one with a null token for an article without any."""
    return with_tokens(articles).select("article_id", F.explode_outer("tokens").alias("token"))


def news_tagging(articles: DataFrame, tags: DataFrame) -> DataFrame:
    """Best tag by keyword hits (ties to the lowest tag id); null tag and 0 hits without any."""
    keywords = tags.select("tag_id", F.explode("keywords").alias("token")).distinct()
    hits = (token_rows(articles).join(keywords, "token", "left")
            .groupBy("article_id", "tag_id").agg(F.count("tag_id").alias("hits")))
    best = F.max(F.when(F.col("hits") > 0, F.struct("hits", (-F.col("tag_id")).alias("neg_id"))))
    return hits.groupBy("article_id").agg(best.alias("b")).select(
        "article_id", (-F.col("b.neg_id")).cast("long").alias("tag_id"), F.coalesce("b.hits", F.lit(0)).cast("long").alias("hits"))


def lexicon_sentiment(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Mean polarity of the tokens found in the lexicon, 0 when none match."""
    return (token_rows(articles).join(lexicon.select("token", "polarity"), "token", "left").groupBy("article_id")
            .agg(F.count("polarity").alias("matched"), F.coalesce(F.avg("polarity"), F.lit(0.0)).alias("lexicon_score")))


def sentiment_label(score, threshold: float = DEFAULT.news.label_threshold) -> Column:
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s >= threshold, "POSITIVE").when(s <= -threshold, "NEGATIVE").when(s.isNotNull(), "NEUTRAL")


def alias_grams(symbols: DataFrame) -> DataFrame:
    toks = letter_tokens(F.col("alias"))
    return (symbols.select("symbol_id", F.explode("aliases").alias("alias"))
            .select("symbol_id", F.array_join(toks, " ").alias("gram"), F.size(toks).alias("n"))
            .where(F.col("n") > 0).distinct())


def news_coin_map(articles: DataFrame, symbols: DataFrame, sources: DataFrame) -> DataFrame:
    """Mentions per article and coin, the coin's share of mentions and the source-weighted confidence."""
    grams = alias_grams(symbols)
    longest = grams.agg(F.max("n")).scalar()
    rel = sources.select(F.lower("host").alias("host"), "reliability")
    t = (with_tokens(articles).withColumn("host", url_host("url")).join(rel, "host", "left")
         .select(F.col("article_id").alias("news_id"), "reliability", "tokens", F.explode(F.sequence(F.lit(1), longest)).alias("n")))
    starts = F.when(F.size("tokens") >= F.col("n"), F.sequence(F.lit(1), F.size("tokens") - F.col("n") + 1))
    gram = F.transform(starts, lambda i: F.array_join(F.slice("tokens", i, F.col("n")), " "))
    found = t.select("news_id", "reliability", "n", F.posexplode(gram).alias("pos", "gram")).join(grams, ["gram", "n"])
    # one shuffle by article serves the distinct, the counts and the shares
    hits = found.select("news_id", "reliability", "symbol_id", "pos").repartition("news_id").distinct()
    counts = hits.groupBy("news_id", "symbol_id", "reliability").agg(F.count(F.lit(1)).alias("mentions"))
    share = F.col("mentions") / F.sum("mentions").over(Window.partitionBy("news_id"))
    return (counts.withColumn("share", share)
            .select("news_id", "symbol_id", "mentions", "share",
                    (F.col("share") * F.coalesce("reliability", F.lit(1.0))).alias("confidence")))


def sentiment_weight(mapping: DataFrame, articles: DataFrame, tags: DataFrame, weights: dict | None = None) -> DataFrame:
    """Relevance- and tag-weighted article sentiment, clamped to [-1, 1]."""
    tw = tags.select("tag_id", F.col("tag_weight"))
    if weights:
        repl = F.create_map(*[x for k, v in weights.items() for x in (F.lit(int(k)), F.lit(float(v)))])
        tw = tw.withColumn("tag_weight", F.coalesce(F.try_element_at(repl, F.col("tag_id")), F.col("tag_weight")))
    a = articles.where(F.col("published_at").isNotNull()).select(
        F.col("article_id").alias("news_id"), F.col("published_at").alias("event_time"),
        F.col("sentiment_score").alias("raw_sentiment"), "tag_id")
    j = (mapping.select("news_id", "symbol_id", "confidence").join(a, "news_id")
         .join(F.broadcast(tw), "tag_id", "left")
         .withColumn("tag_weight", F.coalesce("tag_weight", F.lit(DEFAULT.news.default_weight))))
    weighted = F.col("raw_sentiment") * F.col("confidence") * F.col("tag_weight")
    return j.select("news_id", "symbol_id", "event_time", "raw_sentiment",
                    sentiment_label("raw_sentiment").alias("sentiment_label"), "confidence", "tag_weight",
                    weighted.alias("weighted_score"), clamp(weighted, -1.0, 1.0).alias("final_score"), "tag_id")


def window_start(ts, seconds: int = DEFAULT.news.window_seconds) -> Column:
    return floor_time(ts, seconds)


def sentiment_window(weighted: DataFrame, seconds: int = DEFAULT.news.window_seconds) -> DataFrame:
    """Count and mean final score per coin and fixed window (partial aggregation skew-proofs hot coins)."""
    return (weighted.withColumn("window_start", window_start("event_time", seconds))
            .groupBy("symbol_id", "window_start")
            .agg(F.count(F.lit(1)).cast("int").alias("news_count"), F.avg("final_score").alias("sentiment"))
            .select("symbol_id", "window_start", add_seconds("window_start", seconds).alias("window_end"),
                    "news_count", "sentiment"))


def sentiment_asof(rows: DataFrame, windows: DataFrame, time_col: str,
                   seconds: int = DEFAULT.news.window_seconds,
                   tolerance: int = DEFAULT.news.asof_tolerance_seconds) -> DataFrame:
    """Latest finished window with time - tolerance <= window_end <= time, per row.

    Window ends sit on a fixed grid.  A window is the latest one for every
    time from its end up to the next window's end of the same coin (one
    ``lead`` over that coin's windows), clipped to ``tolerance``; so each
    window is expanded into the grid slots it covers and rows equi-join on
    (symbol, slot).  Rows are never multiplied, no row-level aggregation is
    needed, and a hot coin's rows spread over many slots.
    """
    step = F.lit(seconds).cast("long")
    end_s = F.unix_seconds("window_end")
    nxt = F.lead(end_s).over(Window.partitionBy("symbol_id").orderBy("window_start"))
    last_slot = F.least(F.coalesce(nxt - step, end_s + F.lit(tolerance)), end_s + F.lit(tolerance))
    covered = (windows.select("symbol_id", "window_start", "window_end", "news_count", "sentiment",
                              end_s.alias("_end"), last_slot.alias("_last"))
               .select("*", F.explode(F.sequence(F.col("_end"), F.col("_last"), step)).alias("_slot")))
    t = F.unix_seconds(F.col(time_col))
    keyed = rows.withColumn("_slot", F.floor(t / step) * step)
    j = keyed.join(covered.select("symbol_id", "_slot", "_end", "window_start", "news_count", "sentiment"),
                   ["symbol_id", "_slot"], "left")
    ok = F.col("_end").isNotNull() & (t <= F.col("_end") + F.lit(tolerance))
    return j.select(*rows.columns, *[F.when(ok, F.col(c)).alias(c) for c in ("window_start", "news_count", "sentiment")])
