SELECT series, season, constructor, min(best_position) AS best_position,
    count(price_change_pct) AS n_changes, avg(price_change_pct) AS avg_variation
FROM ticker_variation
GROUP BY ALL
