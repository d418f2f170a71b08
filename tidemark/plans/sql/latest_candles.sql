-- Newest 20 bars per series, rank 1 newest.
SELECT * FROM (
    SELECT symbol_id, interval_id, open_time, close_time, close_price, volume,
           row_number() OVER (PARTITION BY symbol_id, interval_id ORDER BY open_time DESC)::INTEGER AS rank
    FROM kline_bar)
WHERE rank <= 20
