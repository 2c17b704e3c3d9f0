SELECT *, median(return_pct) OVER (PARTITION BY ticker_date) AS market_pct
FROM (
    SELECT ticker, ticker_date, lag(ticker_date) OVER days AS previous_date,
        (close - lag(close) OVER days) / lag(close) OVER days * 100 AS return_pct
    FROM scan_price_bars
    WHERE close > 0
    WINDOW days AS (PARTITION BY ticker ORDER BY ticker_date)
)
WHERE previous_date IS NOT NULL
