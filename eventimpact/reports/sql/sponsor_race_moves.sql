SELECT ticker, race_date, count(DISTINCT constructor) AS n_teams,
    min(best_position) AS best_position, round(median(price_change_pct), 9) AS move_pct
FROM ticker_variation
WHERE price_change_pct IS NOT NULL
GROUP BY ALL
