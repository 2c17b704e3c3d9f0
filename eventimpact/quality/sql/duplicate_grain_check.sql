SELECT season, constructor, race_name, ticker, count(*) AS n_rows
FROM ticker_variation
GROUP BY ALL
HAVING n_rows > 1
