-- Sorted distinct codes of the rules that fired at each winning trade's signal bar.
WITH trades AS (
    SELECT r.signal_id, s.symbol_id, s.interval_id, s.signal_time, s.signal_type, r.result_status, r.pnl_pct,
           r.confirmed_at, CASE WHEN r.result_status = 'WIN' THEN 1 ELSE 0 END AS is_win
    FROM trade_result r JOIN trade_signal s ON s.signal_id = r.signal_id
    WHERE s.signal_type IN ('BUY', 'SELL') AND r.pnl_pct IS NOT NULL AND r.confirmed_at IS NOT NULL),
fired AS (
    SELECT v.symbol_id, v.interval_id, v.calculating_at, r.metric_code
    FROM metric_value v JOIN metric_rule r ON r.metric_id = v.metric_id WHERE v.metric_value = 1),
baskets AS (
    SELECT t.signal_id, t.is_win,
           coalesce(list_sort(list_distinct(list(f.metric_code) FILTER (WHERE f.metric_code IS NOT NULL))), []::VARCHAR[]) AS items
    FROM trades t LEFT JOIN fired f ON f.symbol_id = t.symbol_id AND f.interval_id = t.interval_id AND f.calculating_at = t.signal_time
    GROUP BY t.signal_id, t.is_win)
SELECT signal_id, items FROM baskets WHERE is_win = 1
