SELECT ticker, finish, day_offset, (ticker_close - before_close) / before_close * 100 AS path_pct
FROM banded_variation JOIN price_history USING (ticker, constructor, race_date)
WHERE before_close > 0 AND ticker_close > 0 AND day_offset BETWEEN -5 AND 5
