SELECT DISTINCT constructor, ticker, currency, n_currencies
FROM ticker_variation JOIN ticker_currency USING (ticker)
