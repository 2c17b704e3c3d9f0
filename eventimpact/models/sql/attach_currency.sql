SELECT DISTINCT constructor AS display_name, yfinance_ticker AS ticker,
    first_value(currency) OVER (PARTITION BY yfinance_ticker ORDER BY line_no) AS currency
FROM sponsors
QUALIFY constructor IS NOT NULL AND yfinance_ticker IS NOT NULL
