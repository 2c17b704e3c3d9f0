SELECT *
FROM scan_price_bars
JOIN (SELECT ticker, ticker_date, count(*) AS n_deliveries FROM trading_date GROUP BY ALL)
    USING (ticker, ticker_date)
