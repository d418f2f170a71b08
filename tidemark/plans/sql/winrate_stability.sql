-- Spread of the rolling 20-trade win rate per series.
WITH trades AS (
    SELECT r.signal_id, s.symbol_id, s.interval_id, s.signal_time, s.signal_type, r.result_status, r.pnl_pct,
           r.confirmed_at, CASE WHEN r.result_status = 'WIN' THEN 1 ELSE 0 END AS is_win
    FROM trade_result r JOIN trade_signal s ON s.signal_id = r.signal_id
    WHERE s.signal_type IN ('BUY', 'SELL') AND r.pnl_pct IS NOT NULL AND r.confirmed_at IS NOT NULL),
r AS (
    SELECT symbol_id, interval_id,
           CASE WHEN count(*) OVER f = 20 THEN avg(is_win::DOUBLE) OVER f END AS win_rate
    FROM trades
    WINDOW f AS (PARTITION BY symbol_id, interval_id ORDER BY confirmed_at, signal_time, signal_id
                 ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT symbol_id, interval_id, count(win_rate) AS windows, stddev_pop(win_rate) AS win_rate_std,
       min(win_rate) AS win_rate_min, max(win_rate) AS win_rate_max
FROM r GROUP BY symbol_id, interval_id
