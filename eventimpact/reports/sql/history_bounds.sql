SELECT DISTINCT ticker, constructor, race_date, first_date, last_date FROM price_history
