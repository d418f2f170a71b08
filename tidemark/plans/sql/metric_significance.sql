-- Two-proportion z-score of the win rate with and without each rule, screened at 1.96.
WITH trades AS (
    SELECT r.signal_id, s.symbol_id, s.interval_id, s.signal_time, s.signal_type, r.result_status, r.pnl_pct,
           r.confirmed_at, CASE WHEN r.result_status = 'WIN' THEN 1 ELSE 0 END AS is_win
    FROM trade_result r JOIN trade_signal s ON s.signal_id = r.signal_id
    WHERE s.signal_type IN ('BUY', 'SELL') AND r.pnl_pct IS NOT NULL AND r.confirmed_at IS NOT NULL),
c AS (
    SELECT v.metric_id,
           count(*) FILTER (WHERE v.metric_value = 1) AS n_with,
           coalesce(sum(t.is_win) FILTER (WHERE v.metric_value = 1), 0) AS wins_with,
           count(*) FILTER (WHERE v.metric_value = 0) AS n_without,
           coalesce(sum(t.is_win) FILTER (WHERE v.metric_value = 0), 0) AS wins_without
    FROM trades t
    JOIN metric_value v ON v.symbol_id = t.symbol_id AND v.interval_id = t.interval_id AND v.calculating_at = t.signal_time
    GROUP BY v.metric_id),
z AS (
    SELECT metric_id,
           CASE WHEN n_with = 0 OR n_without = 0 THEN NULL
                WHEN (wins_with + wins_without) / (n_with + n_without) IN (0, 1) THEN NULL
                ELSE (wins_with / n_with - wins_without / n_without) /
                     sqrt(((wins_with + wins_without) / (n_with + n_without)) * (1 - (wins_with + wins_without) / (n_with + n_without))
                          * (1 / n_with + 1 / n_without)) END AS z
    FROM c)
SELECT metric_id, z, abs(z) >= 1.96 AS significant FROM z
