SELECT ticker, constructor, race_date, ticker_date, currency, open, close, high, low, volume
FROM possible_requests JOIN scan_price_bars USING (ticker)
WHERE ticker_date >= start_date AND ticker_date < end_date
