SELECT *, 100 * product(1 + return_pct / 100) OVER (
    PARTITION BY constructor ORDER BY ticker_date
) AS index_level
FROM (
    SELECT constructor, ticker_date, count(*) AS n_tickers, avg(return_pct) AS return_pct
    FROM sponsors_of_team JOIN daily_returns USING (ticker)
    GROUP BY ALL
)
