-- One article per exact URL: the earliest crawl, ties to the lowest id.
WITH a AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY crawled_at, article_id) AS rn FROM news_article)
    WHERE rn = 1),
arts AS (
    SELECT *, list_transform(regexp_extract_all(concat_ws(' ', title, body), '\p{L}+'), lambda x: lower(x)) AS tokens FROM a)
SELECT article_id, url, title, published_at, crawled_at, view_number, sentiment_score, tag_id FROM arts
