SELECT series, season, round, race_name, race_date,
    race_date - days_back AS start_date, race_date + days_ahead AS end_date
FROM scan_race_calendar JOIN window_offsets ON race_weekday = isodow(race_date)
