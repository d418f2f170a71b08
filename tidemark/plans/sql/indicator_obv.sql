-- On-balance volume: exact running sum of volume signed by the close's direction.
WITH d AS (
    SELECT symbol_id, interval_id, open_time, close_time,
           CASE WHEN close_price > lag(close_price) OVER w THEN volume
                WHEN close_price < lag(close_price) OVER w THEN -volume
                ELSE 0 END AS signed
    FROM kline_bar
    WINDOW w AS (PARTITION BY symbol_id, interval_id ORDER BY open_time))
SELECT symbol_id, interval_id, close_time,
       (sum(signed) OVER (PARTITION BY symbol_id, interval_id ORDER BY open_time
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(38, 18) AS obv
FROM d
