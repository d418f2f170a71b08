-- The first 12 stored bars of each signal's series opening at or after its time.
WITH b AS (
    SELECT *, row_number() OVER (PARTITION BY symbol_id, interval_id ORDER BY open_time) AS idx FROM kline_bar),
st AS (
    SELECT s.signal_id, s.symbol_id, s.interval_id, min(b.idx) AS start
    FROM trade_signal s
    JOIN b ON b.symbol_id = s.symbol_id AND b.interval_id = s.interval_id AND b.open_time >= s.signal_time
    GROUP BY ALL)
SELECT st.signal_id, (b.idx - st.start + 1)::INTEGER AS step, b.open_time, b.close_time,
       b.high_price::DOUBLE AS high, b.low_price::DOUBLE AS low, b.close_price::DOUBLE AS close
FROM st JOIN b ON b.symbol_id = st.symbol_id AND b.interval_id = st.interval_id
              AND b.idx BETWEEN st.start AND st.start + 11
