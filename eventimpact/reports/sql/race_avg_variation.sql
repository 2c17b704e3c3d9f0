SELECT series, season, race_name, constructor, count(price_change_pct) AS n_changes,
    avg(price_change_pct) AS avg_variation,
    row_number() OVER (
        PARTITION BY series, season, race_name
        ORDER BY round(avg_variation, 9) DESC NULLS LAST, constructor
    )::INT AS place
FROM ticker_variation
GROUP BY series, season, race_name, constructor
