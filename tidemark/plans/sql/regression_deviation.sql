-- Residual of close from its rolling 50-bar fitted line, in units of the fit's residual deviation.
WITH b AS (
    SELECT symbol_id, interval_id, close_time, close_price::DOUBLE AS y,
           row_number() OVER (PARTITION BY symbol_id, interval_id ORDER BY open_time)::DOUBLE AS x
    FROM kline_bar),
f AS (
    SELECT symbol_id, interval_id, close_time, y, x, count(*) OVER w AS n,
           regr_slope(y, x) OVER w AS slope, regr_intercept(y, x) OVER w AS intercept,
           regr_syy(y, x) OVER w AS syy, regr_sxy(y, x) OVER w AS sxy, regr_sxx(y, x) OVER w AS sxx
    FROM b WINDOW w AS (PARTITION BY symbol_id, interval_id ORDER BY x ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)),
r AS (
    SELECT symbol_id, interval_id, close_time, y - (intercept + slope * x) AS residual,
           sqrt(greatest(syy - sxy * sxy / sxx, 0) / 50) AS s
    FROM f WHERE n = 50)
SELECT symbol_id, interval_id, close_time, residual,
       CASE WHEN s = 0 THEN NULL ELSE residual / s END AS z,
       CASE WHEN s = 0 THEN NULL WHEN residual / s >= 2 THEN 'OVERBOUGHT' WHEN residual / s <= -2 THEN 'OVERSOLD'
            ELSE 'NORMAL' END AS zone
FROM r
