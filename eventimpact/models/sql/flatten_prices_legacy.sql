SELECT ticker, constructor, ticker_date AS date, open, close, high, low, volume
FROM event_window_join
