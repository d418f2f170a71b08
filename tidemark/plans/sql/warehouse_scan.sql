-- Stored 2h candles of the symbol names held by ids 1 and 2.
SELECT k.kline_id, s.symbol_name, k.symbol_id, k.interval_id, k.open_time, k.close_time,
       k.open_price, k.high_price, k.low_price, k.close_price, k.volume
FROM kline_bar k
JOIN market_symbol s ON s.symbol_id = k.symbol_id
JOIN bar_interval i ON i.interval_id = k.interval_id
WHERE s.symbol_name IN (SELECT symbol_name FROM market_symbol WHERE symbol_id IN (1, 2))
  AND i.interval_name = '2h'
