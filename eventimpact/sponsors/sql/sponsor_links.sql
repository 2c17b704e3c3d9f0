SELECT DISTINCT constructor, yfinance_ticker
FROM sponsors
WHERE constructor IS NOT NULL AND yfinance_ticker IS NOT NULL
