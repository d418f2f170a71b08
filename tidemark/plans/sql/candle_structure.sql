-- Body, range, body share and percentage return of every stored bar.
SELECT symbol_id, interval_id, open_time,
       close_price::DOUBLE - open_price::DOUBLE AS body,
       high_price::DOUBLE - low_price::DOUBLE AS bar_range,
       CASE WHEN high_price::DOUBLE - low_price::DOUBLE = 0 THEN NULL
            ELSE (close_price::DOUBLE - open_price::DOUBLE) / (high_price::DOUBLE - low_price::DOUBLE) END AS body_ratio,
       (close_price::DOUBLE / lag(close_price::DOUBLE) OVER w - 1) * 100 AS return_pct
FROM kline_bar
WINDOW w AS (PARTITION BY symbol_id, interval_id ORDER BY open_time)
