SELECT series, season, round, race_name, race_date, constructor, min(position) AS best_position
FROM stg_race_results
GROUP BY ALL
