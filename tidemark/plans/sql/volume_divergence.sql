-- Price and on-balance volume changes over 14 bars, flagged when their signs disagree.
WITH d AS (
    SELECT symbol_id, interval_id, open_time, close_time, close_price::DOUBLE AS close,
           row_number() OVER w AS i,
           CASE WHEN close_price > lag(close_price) OVER w THEN volume
                WHEN close_price < lag(close_price) OVER w THEN -volume ELSE 0 END AS signed
    FROM kline_bar
    WINDOW w AS (PARTITION BY symbol_id, interval_id ORDER BY open_time)),
o AS (
    SELECT *, sum(signed) OVER (PARTITION BY symbol_id, interval_id ORDER BY open_time
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS obv
    FROM d),
c AS (
    SELECT symbol_id, interval_id, close_time, i,
           close - lag(close, 14) OVER w AS price_change,
           (obv - lag(obv, 14) OVER w)::DOUBLE AS obv_change
    FROM o
    WINDOW w AS (PARTITION BY symbol_id, interval_id ORDER BY open_time))
SELECT symbol_id, interval_id, close_time, price_change, obv_change,
       (price_change > 0 AND obv_change < 0) OR (price_change < 0 AND obv_change > 0) AS divergence,
       CASE WHEN price_change > 0 AND obv_change < 0 THEN 'BEARISH'
            WHEN price_change < 0 AND obv_change > 0 THEN 'BULLISH' END AS kind
FROM c
WHERE i > 14
