-- The ten strongest rules by confidence, then lift, then canonical keys.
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
    GROUP BY t.signal_id, t.is_win),
wins AS (SELECT items FROM baskets WHERE is_win = 1),
n AS (SELECT count(*) AS n FROM wins),
subsets AS (
    SELECT list_sort(list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1)) AS s
    FROM wins, LATERAL (SELECT unnest(generate_series(1, (1::BIGINT << len(items)) - 1)) AS m)),
frequent AS (
    SELECT s AS items, count(*) AS freq FROM subsets GROUP BY s HAVING count(*) / (SELECT n FROM n) >= 0.10),
rules AS (
    SELECT list_filter(z.items, lambda x: x <> y.v) AS antecedent, [y.v] AS consequent, z.freq AS f_xy
    FROM frequent z, LATERAL (SELECT unnest(z.items) AS v) y WHERE len(z.items) >= 2),
scored AS (
    SELECT to_json(r.antecedent)::VARCHAR AS antecedent_hash, to_json(r.consequent)::VARCHAR AS consequent_hash,
           r.antecedent, r.consequent, r.f_xy / fx.freq AS confidence,
           (r.f_xy / fx.freq) / (fy.freq / (SELECT n FROM n)) AS lift, r.f_xy / (SELECT n FROM n) AS support
    FROM rules r JOIN frequent fx ON fx.items = r.antecedent JOIN frequent fy ON fy.items = r.consequent)
SELECT row_number() OVER (ORDER BY confidence DESC, lift DESC, antecedent_hash, consequent_hash)::INTEGER AS rank,
       antecedent_hash, consequent_hash, confidence, lift
FROM scored WHERE confidence >= 0.60 AND lift >= 1.0
QUALIFY rank <= 10
