-- Stored symbols unchanged, plus new well-formed names from the stream numbered after the largest id.
WITH cand AS (
    SELECT DISTINCT json_extract_string(payload, '$.symbol') AS symbol_name
    FROM kline_update
    WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.symbol') = 'VARCHAR'
      AND regexp_full_match(json_extract_string(payload, '$.symbol'), '[A-Z0-9]{2,20}')),
fresh AS (
    SELECT symbol_name FROM cand WHERE symbol_name NOT IN (SELECT symbol_name FROM market_symbol))
SELECT symbol_id, symbol_name, FALSE AS is_new FROM market_symbol
UNION ALL
SELECT (SELECT max(symbol_id) FROM market_symbol) + row_number() OVER (ORDER BY symbol_name::BLOB), symbol_name, TRUE
FROM fresh
