-- Stored signals counted by series, UTC day, type and stored status.
SELECT symbol_id, interval_id, CAST(to_timestamp(floor(epoch(signal_time) / 86400) * 86400) AS DATE) AS day,
       signal_type, status, count(*) AS signals
FROM trade_signal GROUP BY ALL
