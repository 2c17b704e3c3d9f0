SELECT series, season, constructor, race_name, race_date FROM list_races
