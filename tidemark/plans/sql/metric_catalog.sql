-- Active rules with each side's total of positive active weights.
WITH act AS (SELECT * FROM metric_rule WHERE coalesce(is_active, TRUE))
SELECT metric_id, metric_code, indicator_name, direction, threshold_start, threshold_end, window_size,
       metric_weight, side, category, symbol_id, interval_id,
       (SELECT sum(metric_weight) FROM act b WHERE b.side = a.side AND b.metric_weight > 0)::DECIMAL(16, 2) AS side_total
FROM act a
