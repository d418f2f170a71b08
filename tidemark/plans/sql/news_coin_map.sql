-- Coin mentions per article from alias token sequences, share and source-weighted confidence.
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
    LEFT JOIN news_source s ON lower(s.host) = lower(regexp_extract(x.url, '://([^/:?]*)', 1)))
SELECT news_id, symbol_id, mentions, share, confidence FROM mapping
