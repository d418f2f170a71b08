-- Mean lexicon polarity of the matching token occurrences of every deduplicated article, 0 without a match.
WITH a AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY crawled_at, article_id) AS rn FROM news_article)
    WHERE rn = 1),
t AS (
    SELECT article_id, unnest(list_transform(regexp_extract_all(concat_ws(' ', title, body), '\p{L}+'), lambda x: lower(x))) AS token
    FROM a),
m AS (
    SELECT t.article_id, count(l.token) AS matched, avg(l.polarity) AS score
    FROM t LEFT JOIN sentiment_lexicon l ON l.token = t.token GROUP BY t.article_id)
SELECT n.article_id, coalesce(m.matched, 0) AS matched, coalesce(m.score, 0.0) AS lexicon_score
FROM a n LEFT JOIN m ON m.article_id = n.article_id
