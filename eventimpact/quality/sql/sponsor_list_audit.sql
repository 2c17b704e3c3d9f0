SELECT line_no, 'unknown_team' AS issue
FROM sponsors s ANTI JOIN teams t ON t.display_name = s.constructor
UNION ALL
SELECT line_no, 'unknown_exchange' FROM sponsors ANTI JOIN exchanges USING (exchange)
UNION ALL
SELECT line_no, 'no_currency' FROM sponsors WHERE currency IS NULL
UNION ALL
SELECT line_no, 'no_symbol' FROM sponsors WHERE yfinance_ticker IS NULL
UNION ALL
SELECT s.line_no, 'repeated_pair'
FROM sponsors s SEMI JOIN sponsors e
    ON e.constructor = s.constructor AND e.yfinance_ticker = s.yfinance_ticker
    AND e.line_no < s.line_no
UNION ALL
SELECT line_no, 'currency_conflict'
FROM sponsors
WHERE yfinance_ticker IS NOT NULL
QUALIFY count(DISTINCT currency) OVER (PARTITION BY yfinance_ticker) > 1
UNION ALL
SELECT line_no, 'no_bars'
FROM sponsors s ANTI JOIN price_bars b ON b.ticker = s.yfinance_ticker
WHERE yfinance_ticker IS NOT NULL
