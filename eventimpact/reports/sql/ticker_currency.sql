SELECT ticker, min(currency) AS currency, count(DISTINCT currency) AS n_currencies
FROM stg_ticker_data
GROUP BY ticker
