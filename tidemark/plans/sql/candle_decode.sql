-- Typed candle rows of every valid raw candle message.
WITH m AS (
    SELECT msg_id, received_at, payload, json_valid(payload) AS ok FROM kline_update),
p AS (
    SELECT msg_id, received_at, payload,
           CASE WHEN ok THEN json_type(payload) END AS t,
           CASE WHEN ok THEN json_type(payload, '$.symbol') END AS t_symbol,
           CASE WHEN ok THEN json_type(payload, '$.interval') END AS t_interval,
           CASE WHEN ok THEN json_type(payload, '$.open') END AS t_open,
           CASE WHEN ok THEN json_type(payload, '$.high') END AS t_high,
           CASE WHEN ok THEN json_type(payload, '$.low') END AS t_low,
           CASE WHEN ok THEN json_type(payload, '$.close') END AS t_close,
           CASE WHEN ok THEN json_type(payload, '$.volume') END AS t_volume,
           CASE WHEN ok THEN json_type(payload, '$.open_time') END AS t_open_time,
           CASE WHEN ok THEN json_type(payload, '$.closed') END AS t_closed,
           CASE WHEN ok THEN json_extract_string(payload, '$.symbol') END AS symbol,
           CASE WHEN ok THEN json_extract_string(payload, '$.interval') END AS interval_name,
           CASE WHEN ok THEN json_extract_string(payload, '$.open') END AS s_open,
           CASE WHEN ok THEN json_extract_string(payload, '$.high') END AS s_high,
           CASE WHEN ok THEN json_extract_string(payload, '$.low') END AS s_low,
           CASE WHEN ok THEN json_extract_string(payload, '$.close') END AS s_close,
           CASE WHEN ok THEN json_extract_string(payload, '$.volume') END AS s_volume,
           CASE WHEN ok THEN json_extract_string(payload, '$.open_time') END AS s_open_time,
           CASE WHEN ok THEN json_extract_string(payload, '$.closed') END AS s_closed
    FROM m),
typed AS (
    SELECT p.*, s.symbol_id, i.interval_id, i.seconds,
           TRY_CAST(s_open AS DECIMAL(20, 10)) AS o, TRY_CAST(s_high AS DECIMAL(20, 10)) AS h,
           TRY_CAST(s_low AS DECIMAL(20, 10)) AS l, TRY_CAST(s_close AS DECIMAL(20, 10)) AS c,
           TRY_CAST(s_volume AS DECIMAL(38, 18)) AS v,
           TRY_CAST(s_open_time AS BIGINT) AS open_ms, TRY_CAST(s_closed AS BOOLEAN) AS closed
    FROM p
    LEFT JOIN market_symbol s ON s.symbol_name = p.symbol
    LEFT JOIN bar_interval i ON i.interval_name = p.interval_name),
valid AS (
    SELECT msg_id, received_at, symbol_id, interval_id, make_timestamp(open_ms * 1000) AS open_time,
           make_timestamp(open_ms * 1000) + to_seconds(seconds) AS close_time,
           o AS open_price, h AS high_price, l AS low_price, c AS close_price, v AS volume, closed
    FROM typed
    WHERE t = 'OBJECT' AND t_symbol = 'VARCHAR' AND t_interval = 'VARCHAR' AND t_open = 'VARCHAR' AND t_high = 'VARCHAR'
      AND t_low = 'VARCHAR' AND t_close = 'VARCHAR' AND t_volume = 'VARCHAR'
      AND t_open_time IN ('UBIGINT', 'BIGINT') AND t_closed = 'BOOLEAN'
      AND symbol_id IS NOT NULL AND interval_id IS NOT NULL
      AND regexp_full_match(s_open, '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(s_high, '-?[0-9]+(\.[0-9]+)?')
      AND regexp_full_match(s_low, '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(s_close, '-?[0-9]+(\.[0-9]+)?')
      AND regexp_full_match(s_volume, '-?[0-9]+(\.[0-9]+)?')
      AND o > 0 AND h > 0 AND l > 0 AND c > 0 AND v >= 0 AND l <= least(o, c) AND h >= greatest(o, c)
      AND open_ms % (seconds * 1000) = 0)
SELECT * FROM valid
