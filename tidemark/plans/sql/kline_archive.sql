-- Candles closing before the earliest close time plus 30 days move to history; the rest stay current.
SELECT kline_id, symbol_id, interval_id, open_time, close_time, close_price,
       CASE WHEN close_time < (SELECT min(close_time) FROM kline_bar) + INTERVAL 30 DAY THEN 'history' ELSE 'current' END AS tier
FROM kline_bar
