SELECT ticker, constructor, race_date, ticker_date AS after_date, ticker_close AS after_close
FROM rank_after
WHERE rn = 1
