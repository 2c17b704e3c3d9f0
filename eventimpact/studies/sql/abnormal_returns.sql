WITH fits AS (
    SELECT ticker, race_date, end_date, count(*) AS n_fit,
        regr_intercept(return_pct, market_pct) AS alpha, regr_slope(return_pct, market_pct) AS beta
    FROM (SELECT DISTINCT ticker, race_date, start_date, end_date FROM event_sponsors)
    JOIN daily_returns USING (ticker)
    WHERE start_date - ticker_date BETWEEN 1 AND 120
    GROUP BY ALL
    HAVING n_fit >= 30 AND min(market_pct) < max(market_pct)
)
SELECT ticker, race_date, n_fit, alpha, beta, count(*) AS n_after,
    sum(return_pct - alpha - beta * market_pct) AS abnormal_pct
FROM fits JOIN daily_returns USING (ticker)
WHERE ticker_date > race_date AND ticker_date < end_date
GROUP BY ALL
