-- Closes beyond the prior 20-bar high or low, confirmed when volume is at least 1.5 times the prior mean.
WITH b AS (
    SELECT symbol_id, interval_id, close_time, close_price::DOUBLE AS close, volume::DOUBLE AS volume,
           count(*) OVER w AS n, max(high_price::DOUBLE) OVER w AS prior_high, min(low_price::DOUBLE) OVER w AS prior_low,
           avg(volume::DOUBLE) OVER w AS prior_volume
    FROM kline_bar
    WINDOW w AS (PARTITION BY symbol_id, interval_id ORDER BY open_time ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT symbol_id, interval_id, close_time,
       CASE WHEN close > prior_high THEN 'UP' ELSE 'DOWN' END AS direction,
       prior_high, prior_low, prior_volume, volume >= 1.5 * prior_volume AS confirmed
FROM b
WHERE n = 20 AND (close > prior_high OR close < prior_low)
