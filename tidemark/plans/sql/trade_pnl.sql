-- Recomputed direction-aware PnL of stored results, and whether it matches the stored figure.
WITH j AS (
    SELECT r.result_id, r.signal_id, s.signal_type, r.pnl_pct,
           CASE WHEN r.exit_price IS NULL OR s.entry_price IS NULL OR s.entry_price = 0 THEN NULL
                ELSE (CASE WHEN s.signal_type = 'BUY' THEN 1 ELSE -1 END) * (r.exit_price - s.entry_price) / s.entry_price * 100
           END AS pnl_calc
    FROM trade_result r JOIN trade_signal s ON s.signal_id = r.signal_id
    WHERE s.signal_type IN ('BUY', 'SELL'))
SELECT *, abs(pnl_calc - pnl_pct) <= 1e-6 * greatest(1, abs(pnl_pct)) AS matches FROM j
