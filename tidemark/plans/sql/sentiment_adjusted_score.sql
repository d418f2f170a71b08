-- Side scores plus the latest finished sentiment window of the coin within 24 hours.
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
act AS (
    SELECT * FROM metric_rule WHERE coalesce(is_active, TRUE)),
sc AS (
    SELECT v.symbol_id, v.interval_id, v.calculating_at,
           coalesce(sum(CASE WHEN a.side = 'BUY' THEN v.metric_value * a.metric_weight END), 0) AS buy_score,
           coalesce(sum(CASE WHEN a.side = 'SELL' THEN v.metric_value * a.metric_weight END), 0) AS sell_score
    FROM metric_value v LEFT JOIN act a ON a.metric_id = v.metric_id
    GROUP BY v.symbol_id, v.interval_id, v.calculating_at),
mx AS (
    SELECT s.symbol_id, s.interval_id,
           greatest(coalesce(sum(CASE WHEN a.side = 'BUY' AND a.metric_weight > 0 THEN a.metric_weight END), 0),
                    coalesce(sum(CASE WHEN a.side = 'SELL' AND a.metric_weight > 0 THEN a.metric_weight END), 0)) AS max_score
    FROM (SELECT DISTINCT symbol_id, interval_id FROM metric_value) s
    LEFT JOIN act a ON (a.symbol_id IS NULL OR a.symbol_id = s.symbol_id)
                   AND (a.interval_id IS NULL OR a.interval_id = s.interval_id)
    GROUP BY s.symbol_id, s.interval_id),
scores AS (
    SELECT sc.*, mx.max_score,
           abs(sc.buy_score::DECIMAL(18,4) - sc.sell_score::DECIMAL(18,4))::DOUBLE AS edge,
           CASE WHEN mx.max_score = 0 THEN NULL ELSE greatest(sc.buy_score, sc.sell_score)::DOUBLE / mx.max_score::DOUBLE END AS confidence
    FROM sc JOIN mx ON mx.symbol_id = sc.symbol_id AND mx.interval_id = sc.interval_id),
sent AS (
    SELECT s.symbol_id, s.interval_id, s.calculating_at, arg_max(w.sentiment, w.window_end) AS sentiment
    FROM scores s LEFT JOIN windows w ON w.symbol_id = s.symbol_id AND w.window_end <= s.calculating_at
                                     AND w.window_end >= s.calculating_at - INTERVAL 24 HOUR
    GROUP BY ALL),
adj AS (
    SELECT s.symbol_id, s.interval_id, s.calculating_at, x.sentiment,
           s.buy_score::DOUBLE + CASE WHEN x.sentiment > 0 THEN x.sentiment ELSE 0 END AS adj_buy_score,
           s.sell_score::DOUBLE + CASE WHEN x.sentiment < 0 THEN abs(x.sentiment) ELSE 0 END AS adj_sell_score,
           s.max_score::DOUBLE + 1 AS adj_max
    FROM scores s JOIN sent x ON x.symbol_id = s.symbol_id AND x.interval_id = s.interval_id AND x.calculating_at = s.calculating_at)
SELECT symbol_id, interval_id, calculating_at, sentiment, adj_buy_score, adj_sell_score,
       greatest(adj_buy_score, adj_sell_score) / adj_max AS adj_confidence
FROM adj
