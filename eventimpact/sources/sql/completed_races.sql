SELECT series, season, round, race_name, race_date FROM scan_race_calendar WHERE completed
