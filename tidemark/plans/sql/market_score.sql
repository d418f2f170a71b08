-- Category sums of the stronger side (BUY on ties) and their ratio to the attainable maximum.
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
    FROM sc JOIN mx ON mx.symbol_id = sc.symbol_id AND mx.interval_id = sc.interval_id),
cats AS (
    SELECT v.symbol_id, v.interval_id, v.calculating_at, a.side, a.category,
           sum(v.metric_value * a.metric_weight)::DOUBLE AS s
    FROM metric_value v JOIN act a ON a.metric_id = v.metric_id
    GROUP BY ALL)
SELECT x.symbol_id, x.interval_id, x.calculating_at, x.side,
       coalesce(max(CASE WHEN c.category = 'Trend' THEN c.s END), 0) AS trend,
       coalesce(max(CASE WHEN c.category = 'Momentum' THEN c.s END), 0) AS momentum,
       coalesce(max(CASE WHEN c.category = 'Volume' THEN c.s END), 0) AS volume,
       coalesce(max(CASE WHEN c.category = 'Volatility' THEN c.s END), 0) AS volatility,
       coalesce(sum(c.s), 0) AS market_score,
       CASE WHEN any_value(x.max_score) = 0 THEN NULL ELSE coalesce(sum(c.s), 0) / any_value(x.max_score)::DOUBLE END AS market_ratio
FROM (SELECT *, CASE WHEN buy_score >= sell_score THEN 'BUY' ELSE 'SELL' END AS side FROM scores) x
LEFT JOIN cats c ON c.symbol_id = x.symbol_id AND c.interval_id = x.interval_id
                AND c.calculating_at = x.calculating_at AND c.side = x.side
GROUP BY x.symbol_id, x.interval_id, x.calculating_at, x.side
