-- Edge between the side scores and the stronger side's share of the attainable maximum.
WITH act AS (
    SELECT * FROM metric_rule WHERE coalesce(is_active, TRUE)),
sc AS (
    SELECT v.symbol_id, v.interval_id, v.calculating_at,
           coalesce(sum(CASE WHEN a.side = 'BUY' THEN v.metric_value * a.metric_weight END), 0) AS buy_score,
           coalesce(sum(CASE WHEN a.side = 'SELL' THEN v.metric_value * a.metric_weight END), 0) AS sell_score
    FROM metric_value v LEFT JOIN act a ON a.metric_id = v.metric_id
    GROUP BY v.symbol_id, v.interval_id, v.calculating_at),
mx AS (
    SELECT s.symbol_id, s.interval_id,
           greatest(coalesce(sum(CASE WHEN a.side = 'BUY' AND a.metric_weight > 0 THEN a.metric_weight END), 0),
                    coalesce(sum(CASE WHEN a.side = 'SELL' AND a.metric_weight > 0 THEN a.metric_weight END), 0)) AS max_score
    FROM (SELECT DISTINCT symbol_id, interval_id FROM metric_value) s
    LEFT JOIN act a ON (a.symbol_id IS NULL OR a.symbol_id = s.symbol_id)
                   AND (a.interval_id IS NULL OR a.interval_id = s.interval_id)
    GROUP BY s.symbol_id, s.interval_id),
scores AS (
    SELECT sc.*, mx.max_score,
           abs(sc.buy_score::DECIMAL(18,4) - sc.sell_score::DECIMAL(18,4))::DOUBLE AS edge,
           CASE WHEN mx.max_score = 0 THEN NULL ELSE greatest(sc.buy_score, sc.sell_score)::DOUBLE / mx.max_score::DOUBLE END AS confidence
    FROM sc JOIN mx ON mx.symbol_id = sc.symbol_id AND mx.interval_id = sc.interval_id)
SELECT symbol_id, interval_id, calculating_at, edge, confidence FROM scores
