WITH backed AS (
    SELECT series, season, constructor, list(DISTINCT ticker) AS tickers
    FROM ticker_variation
    GROUP BY ALL
)
SELECT series, season, a.constructor AS constructor_a, b.constructor AS constructor_b,
    len(list_intersect(a.tickers, b.tickers)) AS n_shared,
    n_shared / len(list_distinct(a.tickers || b.tickers)) AS overlap
FROM backed a JOIN backed b USING (series, season)
WHERE a.constructor < b.constructor AND n_shared > 0
