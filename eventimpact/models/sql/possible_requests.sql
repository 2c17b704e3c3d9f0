-- The requests of every stored or landed team and race date.
SELECT ticker, constructor, race_date, display_name, currency,
    race_date - days_back AS start_date, race_date + days_ahead AS end_date
FROM (SELECT DISTINCT constructor, race_date FROM typed_results)
JOIN sponsors_of_team USING (constructor)
JOIN attach_currency USING (display_name, ticker)
JOIN window_offsets ON race_weekday = isodow(race_date)
