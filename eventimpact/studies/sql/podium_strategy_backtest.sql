WITH legs AS (
    SELECT ticker, constructor, race_date,
        list(ticker_open ORDER BY day_offset)[1] AS bought,
        (list(ticker_close ORDER BY day_offset DESC) FILTER (ticker_close > 0))[1] AS sold
    FROM price_history
    WHERE day_offset BETWEEN 1 AND 5
    GROUP BY ALL
), books AS (
    SELECT series, race_date, best_position IN (1, 2, 3) AS is_long, count(*) AS n,
        avg((sold - bought) / bought * 100) AS mean
    FROM ticker_variation JOIN legs USING (ticker, constructor, race_date)
    WHERE bought > 0 AND sold IS NOT NULL
    GROUP BY ALL
), totals AS (
    SELECT series, race_date, l.n AS n_long, s.n AS n_short, l.mean - s.mean AS spread_pct,
        sum(l.mean - s.mean) OVER (PARTITION BY series ORDER BY race_date) AS total_pct
    FROM books l JOIN books s USING (series, race_date)
    WHERE l.is_long AND NOT s.is_long
)
SELECT *, greatest(0, max(total_pct) OVER (PARTITION BY series ORDER BY race_date)) - total_pct
    AS drawdown_pct
FROM totals
