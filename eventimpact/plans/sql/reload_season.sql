SELECT m.series, m.season, r.series IS NOT NULL AS reloaded, count(DISTINCT round) AS n_rounds,
    count(*) AS n_rows, avg(price_change_pct) AS avg_variation
FROM mart_after_season_reload m LEFT JOIN reloaded_seasons r USING (series, season)
GROUP BY ALL
