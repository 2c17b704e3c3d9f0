SELECT DISTINCT series, season, round, coalesce(l.loaded_round, 0) AS loaded_round, latest_round
FROM scan_race_calendar LEFT JOIN last_loaded_round l USING (series, season)
WHERE round > coalesce(l.loaded_round, 0) AND round <= latest_round
