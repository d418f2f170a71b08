-- Star join of candle facts with symbol and interval names; unmatched ids keep their row.
SELECT k.kline_id, k.symbol_id, s.symbol_name, k.interval_id, i.interval_name, k.open_time, k.close_price
FROM kline_bar k
LEFT JOIN market_symbol s ON s.symbol_id = k.symbol_id
LEFT JOIN bar_interval i ON i.interval_id = k.interval_id
