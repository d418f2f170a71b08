-- Walk-forward folds: 10 training days by confirmation time, 5 test days by signal time, stepping 5 days.
WITH trades AS (
    SELECT r.signal_id, s.symbol_id, s.interval_id, s.signal_time, s.signal_type, r.result_status, r.pnl_pct,
           r.confirmed_at, CASE WHEN r.result_status = 'WIN' THEN 1 ELSE 0 END AS is_win
    FROM trade_result r JOIN trade_signal s ON s.signal_id = r.signal_id
    WHERE s.signal_type IN ('BUY', 'SELL') AND r.pnl_pct IS NOT NULL AND r.confirmed_at IS NOT NULL),
b AS (SELECT floor(epoch(min(signal_time)) / 86400) * 86400 AS t0, epoch(max(signal_time)) AS hi FROM trades),
folds AS (
    SELECT k AS fold, to_timestamp(b.t0 + 864000 + k * 432000) AS test_start, b.t0 + 864000 + k * 432000 AS ts
    FROM b, LATERAL (SELECT unnest(generate_series(0, CAST(floor((b.hi - b.t0 - 864000) / 432000) AS BIGINT))) AS k)
    WHERE b.hi - b.t0 - 864000 >= 0)
SELECT f.fold::INTEGER AS fold, f.test_start,
       (SELECT count(*) FROM trades t WHERE epoch(t.confirmed_at) >= f.ts - 864000 AND epoch(t.confirmed_at) < f.ts) AS train_trades,
       (SELECT avg(is_win::DOUBLE) FROM trades t WHERE epoch(t.confirmed_at) >= f.ts - 864000 AND epoch(t.confirmed_at) < f.ts) AS train_win_rate,
       (SELECT avg(pnl_pct) FROM trades t WHERE epoch(t.confirmed_at) >= f.ts - 864000 AND epoch(t.confirmed_at) < f.ts) AS train_expectancy,
       (SELECT count(*) FROM trades t WHERE epoch(t.signal_time) >= f.ts AND epoch(t.signal_time) < f.ts + 432000) AS test_trades,
       (SELECT avg(is_win::DOUBLE) FROM trades t WHERE epoch(t.signal_time) >= f.ts AND epoch(t.signal_time) < f.ts + 432000) AS test_win_rate,
       (SELECT avg(pnl_pct) FROM trades t WHERE epoch(t.signal_time) >= f.ts AND epoch(t.signal_time) < f.ts + 432000) AS test_expectancy
FROM folds f
