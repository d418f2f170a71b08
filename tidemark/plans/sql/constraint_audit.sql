-- Violation counts of the stored tables' keys, references, enumerations and candle shape.
SELECT 'kline_bar.ohlc_order' AS check_name, count(*) FILTER (
           WHERE low_price > least(open_price, close_price) OR high_price < greatest(open_price, close_price)
              OR low_price > high_price)::BIGINT AS violations FROM kline_bar
UNION ALL
SELECT 'kline_bar.symbol_fk', count(*) FILTER (WHERE symbol_id NOT IN (SELECT symbol_id FROM market_symbol)) FROM kline_bar
UNION ALL
SELECT 'kline_bar.interval_fk', count(*) FILTER (WHERE interval_id NOT IN (SELECT interval_id FROM bar_interval)) FROM kline_bar
UNION ALL
SELECT 'kline_bar.close_time', count(*) FILTER (WHERE i.seconds IS NULL OR k.close_time <> k.open_time + to_seconds(i.seconds))
FROM kline_bar k LEFT JOIN bar_interval i ON i.interval_id = k.interval_id
UNION ALL
SELECT 'metric_value.metric_fk', count(*) FILTER (WHERE metric_id NOT IN (SELECT metric_id FROM metric_rule)) FROM metric_value
UNION ALL
SELECT 'trade_result.signal_fk', count(*) FILTER (WHERE signal_id NOT IN (SELECT signal_id FROM trade_signal)) FROM trade_result
UNION ALL
SELECT 'trade_signal.levels', count(*) FILTER (WHERE signal_type IN ('BUY', 'SELL') AND (entry_price IS NULL
           OR take_profit_price IS NULL OR stop_loss_price IS NULL)) FROM trade_signal
UNION ALL
SELECT 'trade_signal.type_enum', count(*) FILTER (WHERE signal_type NOT IN ('BUY', 'SELL', 'SIDEWAY')) FROM trade_signal
UNION ALL
SELECT 'news_article.url_unique', count(*) - count(DISTINCT url) FROM news_article
UNION ALL
SELECT 'news_article.tag_fk', count(*) FILTER (WHERE tag_id IS NOT NULL AND tag_id NOT IN (SELECT tag_id FROM news_tag))
FROM news_article
