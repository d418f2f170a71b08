-- 14-bar mean plus and minus two population deviations, and the band width relative to the mean.
WITH b AS (
    SELECT symbol_id, interval_id, close_time,
           CASE WHEN count(*) OVER w = 14 THEN avg(close_price::DOUBLE) OVER w END AS mid,
           stddev_pop(close_price::DOUBLE) OVER w AS sd
    FROM kline_bar
    WINDOW w AS (PARTITION BY symbol_id, interval_id ORDER BY open_time ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT symbol_id, interval_id, close_time, mid + 2 * sd AS bb_up14, mid - 2 * sd AS bb_down14,
       CASE WHEN mid = 0 THEN NULL ELSE ((mid + 2 * sd) - (mid - 2 * sd)) / mid END AS bb_width
FROM b
