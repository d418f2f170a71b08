-- Tag with the most keyword hits per deduplicated article, ties to the lowest id.
WITH a AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY crawled_at, article_id) AS rn FROM news_article)
    WHERE rn = 1),
arts AS (
    SELECT *, list_transform(regexp_extract_all(concat_ws(' ', title, body), '\p{L}+'), lambda x: lower(x)) AS tokens FROM a),
tok AS (SELECT article_id, unnest(tokens) AS token FROM arts),
kw AS (SELECT DISTINCT tag_id, unnest(keywords) AS token FROM news_tag),
h AS (SELECT t.article_id, k.tag_id, count(*) AS hits FROM tok t JOIN kw k ON k.token = t.token GROUP BY ALL),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY hits DESC, tag_id) AS rn FROM h) WHERE rn = 1)
SELECT a.article_id, b.tag_id, coalesce(b.hits, 0) AS hits FROM arts a LEFT JOIN best b ON b.article_id = a.article_id
