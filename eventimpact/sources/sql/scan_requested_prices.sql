SELECT ticker, ticker_date, if(ticker_date IS NULL, 'no_data', 'ok') AS status,
    open, high, low, close, volume
FROM (SELECT DISTINCT yfinance_ticker AS ticker FROM sponsors WHERE yfinance_ticker IS NOT NULL)
LEFT JOIN (
    SELECT * FROM scan_price_bars WHERE ticker_date BETWEEN '2026-03-02' AND '2026-03-15'
) USING (ticker)
