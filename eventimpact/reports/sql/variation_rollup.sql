SELECT CASE grouping(season, series, constructor)
        WHEN 0 THEN 'team' WHEN 1 THEN 'series' WHEN 3 THEN 'season' ELSE 'all'
    END AS grain,
    season, series, constructor, count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers,
    count(price_change_pct) AS n_changes, avg(price_change_pct) AS avg_variation,
    min(price_change_pct) AS min_variation, max(price_change_pct) AS max_variation
FROM ticker_variation
GROUP BY ROLLUP (season, series, constructor)
HAVING count(*) > 0
