-- 14-bar mean close per series, null on the first 13 rows.
SELECT symbol_id, interval_id, close_time,
       CASE WHEN count(*) OVER w = 14 THEN avg(close_price::DOUBLE) OVER w END AS sma14
FROM kline_bar
WINDOW w AS (PARTITION BY symbol_id, interval_id ORDER BY open_time ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
