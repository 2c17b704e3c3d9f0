SELECT yfinance_ticker AS ticker, last_date,
    if(last_date IS NULL, 'never_traded', 'stopped') AS status,
    count(DISTINCT constructor) AS n_teams
FROM sponsors
LEFT JOIN (
    SELECT ticker AS yfinance_ticker, max(ticker_date) FILTER (close > 0) AS last_date
    FROM scan_price_bars
    GROUP BY ALL
) USING (yfinance_ticker)
WHERE yfinance_ticker IS NOT NULL AND (last_date IS NULL OR DATE '2026-09-27' - last_date > 30)
GROUP BY ALL
