WITH pairs AS (
    SELECT a.yfinance_ticker AS ticker_a, b.yfinance_ticker AS ticker_b, count(*) AS n_teams
    FROM sponsor_links a JOIN sponsor_links b USING (constructor)
    WHERE ticker_a < ticker_b
    GROUP BY ALL
)
SELECT ticker_a, ticker_b, n_teams, count(*) AS n_days,
    CASE WHEN min(a.return_pct) < max(a.return_pct) AND min(b.return_pct) < max(b.return_pct)
        THEN corr(a.return_pct, b.return_pct)
    END AS correlation
FROM pairs
JOIN daily_returns a ON a.ticker = ticker_a
JOIN daily_returns b ON b.ticker = ticker_b AND b.ticker_date = a.ticker_date
GROUP BY ALL
HAVING n_days >= 30
