SELECT DISTINCT t.constructor, t.display_name, s.yfinance_ticker AS ticker
FROM teams t JOIN sponsors s ON s.constructor = t.display_name
WHERE s.yfinance_ticker IS NOT NULL
