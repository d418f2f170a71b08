-- 15-minute stored bars rolled up into 4-hour buckets counted from the epoch.
SELECT symbol_id,
       to_timestamp(floor(epoch(open_time) / 14400) * 14400) AS open_time,
       to_timestamp(floor(epoch(open_time) / 14400) * 14400 + 14400) AS close_time,
       arg_min(open_price, open_time) AS open_price,
       max(high_price) AS high_price,
       min(low_price) AS low_price,
       arg_max(close_price, open_time) AS close_price,
       sum(volume)::DECIMAL(38, 18) AS volume,
       count(*)::INTEGER AS bar_count
FROM kline_bar
WHERE interval_id = 1
GROUP BY ALL
