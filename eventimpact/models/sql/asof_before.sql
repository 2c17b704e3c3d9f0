SELECT ticker, constructor, race_date, ticker_date AS before_date, ticker_close AS before_close
FROM rank_before
WHERE rn = 1
