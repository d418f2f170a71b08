-- Proposed weight shrunk toward the current one by the rule's win-rate lift over the base rate.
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
base AS (SELECT avg(is_win::DOUBLE) AS b FROM trades),
r AS (
    SELECT a.metric_id, a.metric_weight::DOUBLE AS metric_weight, coalesce(c.n_with, 0) AS n,
           CASE WHEN coalesce(c.n_with, 0) = 0 OR (SELECT b FROM base) = 0 THEN NULL
                ELSE (c.wins_with / c.n_with) / (SELECT b FROM base) END AS lift
    FROM metric_rule a LEFT JOIN c ON c.metric_id = a.metric_id WHERE coalesce(a.is_active, TRUE))
SELECT metric_id, metric_weight, n, lift,
       CASE WHEN lift IS NULL THEN metric_weight ELSE metric_weight * (1 + (lift - 1) * n / (n + 50)) END AS proposed_weight
FROM r
