-- Stored rule values at each stored signal's bar, with the rule code.
SELECT s.signal_id, v.metric_id, r.metric_code, v.metric_value
FROM trade_signal s
JOIN metric_value v ON v.symbol_id = s.symbol_id AND v.interval_id = s.interval_id AND v.calculating_at = s.signal_time
LEFT JOIN metric_rule r ON r.metric_id = v.metric_id
