-- Latest window of the coin that ended within the 24 hours up to each candle's close.
WITH a AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY crawled_at, article_id) AS rn FROM news_article)
    WHERE rn = 1),
arts AS (
    SELECT *, list_transform(regexp_extract_all(concat_ws(' ', title, body), '\p{L}+'), lambda x: lower(x)) AS tokens FROM a),
grams AS (
    SELECT DISTINCT symbol_id, array_to_string(toks, ' ') AS gram, len(toks) AS n, toks[1] AS head FROM (
        SELECT symbol_id, list_transform(regexp_extract_all(alias, '\p{L}+'), lambda x: lower(x)) AS toks
        FROM (SELECT symbol_id, unnest(aliases) AS alias FROM market_symbol))
    WHERE len(toks) > 0),
pos AS (
    SELECT article_id, tokens, unnest(generate_series(1, len(tokens))) AS p FROM arts),
hits AS (
    SELECT DISTINCT pos.article_id, g.symbol_id, pos.p
    FROM pos JOIN grams g ON pos.tokens[pos.p] = g.head
    WHERE pos.p + g.n - 1 <= len(pos.tokens) AND array_to_string(pos.tokens[pos.p:pos.p + g.n - 1], ' ') = g.gram),
counts AS (
    SELECT article_id, symbol_id, count(*) AS mentions FROM hits GROUP BY ALL),
mapping AS (
    SELECT c.article_id AS news_id, c.symbol_id, c.mentions,
           c.mentions / sum(c.mentions) OVER (PARTITION BY c.article_id) AS share,
           c.mentions / sum(c.mentions) OVER (PARTITION BY c.article_id) * coalesce(s.reliability, 1.0) AS confidence
    FROM counts c JOIN arts x ON x.article_id = c.article_id
    LEFT JOIN news_source s ON lower(s.host) = lower(regexp_extract(x.url, '://([^/:?]*)', 1))),
weighted AS (
    SELECT m.news_id, m.symbol_id, x.published_at AS event_time, x.sentiment_score AS raw_sentiment,
           CASE WHEN x.sentiment_score >= 0.05 THEN 'POSITIVE' WHEN x.sentiment_score <= -0.05 THEN 'NEGATIVE'
                ELSE 'NEUTRAL' END AS sentiment_label,
           m.confidence, coalesce(t.tag_weight, 1.0) AS tag_weight,
           x.sentiment_score * m.confidence * coalesce(t.tag_weight, 1.0) AS weighted_score,
           least(greatest(x.sentiment_score * m.confidence * coalesce(t.tag_weight, 1.0), -1), 1) AS final_score
    FROM mapping m JOIN arts x ON x.article_id = m.news_id
    LEFT JOIN news_tag t ON t.tag_id = x.tag_id
    WHERE x.published_at IS NOT NULL),
windows AS (
    SELECT symbol_id, to_timestamp(floor(epoch(event_time) / 7200) * 7200) AS window_start,
           to_timestamp(floor(epoch(event_time) / 7200) * 7200 + 7200) AS window_end,
           count(*)::INTEGER AS news_count, avg(final_score) AS sentiment
    FROM weighted GROUP BY ALL),
c AS (
    SELECT k.symbol_id, k.interval_id, k.close_time, w.window_start, w.news_count, w.sentiment,
           row_number() OVER (PARTITION BY k.symbol_id, k.interval_id, k.close_time ORDER BY w.window_end DESC) AS rn
    FROM kline_bar k LEFT JOIN windows w ON w.symbol_id = k.symbol_id AND w.window_end <= k.close_time
                                       AND w.window_end >= k.close_time - INTERVAL 24 HOUR)
SELECT symbol_id, interval_id, close_time, window_start, news_count, sentiment FROM c WHERE rn = 1
