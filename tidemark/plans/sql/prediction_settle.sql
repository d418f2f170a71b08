-- Each signal's stored result status, or the outcome settled now for open BUY and SELL signals.
WITH b AS (
    SELECT *, row_number() OVER (PARTITION BY symbol_id, interval_id ORDER BY open_time) AS idx FROM kline_bar),
sig AS (
    SELECT * FROM trade_signal
    WHERE signal_type IN ('BUY', 'SELL') AND entry_price IS NOT NULL AND take_profit_price IS NOT NULL
      AND stop_loss_price IS NOT NULL),
st AS (
    SELECT s.signal_id, min(b.idx) AS start
    FROM sig s JOIN b ON b.symbol_id = s.symbol_id AND b.interval_id = s.interval_id AND b.open_time >= s.signal_time
    GROUP BY ALL),
path AS (
    SELECT s.*, b.idx - st.start + 1 AS step, b.high_price::DOUBLE AS high, b.low_price::DOUBLE AS low,
           b.close_price::DOUBLE AS close, b.close_time AS bar_close_time
    FROM sig s JOIN st ON st.signal_id = s.signal_id
    JOIN b ON b.symbol_id = s.symbol_id AND b.interval_id = s.interval_id AND b.idx BETWEEN st.start AND st.start + 11),
touch AS (
    SELECT *,
           CASE WHEN signal_type = 'BUY' THEN high >= take_profit_price ELSE low <= take_profit_price END AS tp,
           CASE WHEN signal_type = 'BUY' THEN low <= stop_loss_price ELSE high >= stop_loss_price END AS sl
    FROM path),
first_hit AS (
    SELECT signal_id, min(step) AS hit_step FROM touch WHERE tp OR sl GROUP BY signal_id),
agg AS (
    SELECT t.signal_id, any_value(t.signal_type) AS signal_type, any_value(t.entry_price) AS entry_price,
           any_value(t.take_profit_price) AS tp_price, any_value(t.stop_loss_price) AS sl_price,
           count(*) AS n, any_value(f.hit_step) AS hit_step,
           bool_or(t.sl AND t.step = f.hit_step) AS hit_loss,
           max(t.bar_close_time) FILTER (WHERE t.step = f.hit_step) AS hit_time,
           max(t.close) FILTER (WHERE t.step = 12) AS last_close,
           max(t.bar_close_time) FILTER (WHERE t.step = 12) AS last_time
    FROM touch t LEFT JOIN first_hit f ON f.signal_id = t.signal_id
    GROUP BY t.signal_id),
outcome AS (
    SELECT signal_id, signal_type, entry_price,
           CASE WHEN hit_step IS NOT NULL AND hit_loss THEN 'LOSS' WHEN hit_step IS NOT NULL THEN 'WIN'
                WHEN n >= 12 THEN 'EXPIRED' END AS result_status,
           CASE WHEN hit_step IS NOT NULL AND hit_loss THEN sl_price WHEN hit_step IS NOT NULL THEN tp_price
                ELSE last_close END AS exit_price,
           CASE WHEN hit_step IS NOT NULL THEN hit_time ELSE last_time END AS confirmed_at,
           (CASE WHEN hit_step IS NOT NULL THEN hit_step ELSE 12 END)::INTEGER AS bars_used
    FROM agg),
settled AS (
    SELECT *, (CASE WHEN signal_type = 'BUY' THEN 1 ELSE -1 END) * (exit_price - entry_price) / entry_price * 100 AS pnl_pct
    FROM outcome WHERE result_status IS NOT NULL)
SELECT s.signal_id, s.signal_type,
       coalesce(r.result_status, CASE WHEN r.signal_id IS NULL THEN x.result_status END,
                CASE WHEN s.signal_type IN ('BUY', 'SELL') THEN 'PENDING' ELSE 'EXPIRED' END) AS derived_status,
       r.signal_id IS NULL AND x.result_status IS NOT NULL AS new_result
FROM trade_signal s
LEFT JOIN trade_result r ON r.signal_id = s.signal_id
LEFT JOIN settled x ON x.signal_id = s.signal_id
