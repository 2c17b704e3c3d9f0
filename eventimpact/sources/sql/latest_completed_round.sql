SELECT series, season, coalesce(max(round) FILTER (completed), 0) AS latest_round
FROM scan_race_calendar
GROUP BY ALL
