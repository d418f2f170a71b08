-- Rolling 50-bar least-squares line of close against x = 1..50.
WITH b AS (
    SELECT symbol_id, interval_id, close_time, close_price::DOUBLE AS y,
           row_number() OVER (PARTITION BY symbol_id, interval_id ORDER BY open_time)::DOUBLE AS x
    FROM kline_bar),
f AS (
    SELECT symbol_id, interval_id, close_time, y, x,
           count(*) OVER w AS n, regr_slope(y, x) OVER w AS slope, regr_intercept(y, x) OVER w AS intercept,
           regr_syy(y, x) OVER w AS syy, regr_sxy(y, x) OVER w AS sxy, regr_sxx(y, x) OVER w AS sxx
    FROM b
    WINDOW w AS (PARTITION BY symbol_id, interval_id ORDER BY x ROWS BETWEEN 49 PRECEDING AND CURRENT ROW))
SELECT symbol_id, interval_id, close_time, slope, intercept + slope * x AS fitted,
       CASE WHEN syy = 0 THEN NULL ELSE 1 - (syy - sxy * sxy / sxx) / syy END AS r2
FROM f
WHERE n = 50
