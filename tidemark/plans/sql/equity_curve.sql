-- Running sum of PnL per series in confirmation order.
WITH trades AS (
    SELECT r.signal_id, s.symbol_id, s.interval_id, s.signal_time, s.signal_type, r.result_status, r.pnl_pct,
           r.confirmed_at, CASE WHEN r.result_status = 'WIN' THEN 1 ELSE 0 END AS is_win
    FROM trade_result r JOIN trade_signal s ON s.signal_id = r.signal_id
    WHERE s.signal_type IN ('BUY', 'SELL') AND r.pnl_pct IS NOT NULL AND r.confirmed_at IS NOT NULL)
SELECT symbol_id, interval_id, signal_id,
       row_number() OVER w::INTEGER AS seq, pnl_pct,
       sum(pnl_pct) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS equity
FROM trades
WINDOW w AS (PARTITION BY symbol_id, interval_id ORDER BY confirmed_at, signal_time, signal_id)
