-- Rolling expectancy falling three times in a row.
WITH trades AS (
    SELECT r.signal_id, s.symbol_id, s.interval_id, s.signal_time, s.signal_type, r.result_status, r.pnl_pct,
           r.confirmed_at, CASE WHEN r.result_status = 'WIN' THEN 1 ELSE 0 END AS is_win
    FROM trade_result r JOIN trade_signal s ON s.signal_id = r.signal_id
    WHERE s.signal_type IN ('BUY', 'SELL') AND r.pnl_pct IS NOT NULL AND r.confirmed_at IS NOT NULL),
r AS (
    SELECT symbol_id, interval_id, signal_id, confirmed_at, signal_time, row_number() OVER w::INTEGER AS seq,
           CASE WHEN count(*) OVER f = 20 THEN avg(pnl_pct) OVER f END AS e
    FROM trades
    WINDOW w AS (PARTITION BY symbol_id, interval_id ORDER BY confirmed_at, signal_time, signal_id),
           f AS (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
l AS (
    SELECT *, lag(e, 1) OVER w AS e1, lag(e, 2) OVER w AS e2, lag(e, 3) OVER w AS e3
    FROM r WINDOW w AS (PARTITION BY symbol_id, interval_id ORDER BY seq))
SELECT symbol_id, interval_id, signal_id, seq,
       CASE WHEN e IS NULL OR e1 IS NULL OR e2 IS NULL OR e3 IS NULL THEN NULL ELSE e < e1 AND e1 < e2 AND e2 < e3 END AS degrading
FROM l
