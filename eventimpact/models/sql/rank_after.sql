SELECT ticker, constructor, race_date, ticker_date, ticker_close, day_offset AS rn
FROM price_history
WHERE day_offset > 0
