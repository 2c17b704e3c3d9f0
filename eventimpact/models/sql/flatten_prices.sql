SELECT ticker, constructor, race_date::VARCHAR AS race_date, ticker_date::TIMESTAMP AS date,
    currency, open, close, high, low, volume
FROM event_window_join
