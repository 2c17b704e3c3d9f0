WITH entries AS (
    SELECT * EXCLUDE (position), min(position) AS position FROM stg_race_results GROUP BY ALL
), paired AS (
    SELECT *, (round, race_name, race_date, constructor) AS entry, position = best_position AS led
    FROM entries
    JOIN ticker_variation USING (series, season, round, race_name, race_date, constructor)
    WHERE price_change_pct IS NOT NULL
)
SELECT series, season, driver, count(DISTINCT entry) AS n_entries,
    count(DISTINCT entry) FILTER (led) AS n_led, avg(price_change_pct) AS avg_variation,
    avg(price_change_pct) FILTER (led) AS avg_led_variation
FROM paired
GROUP BY ALL
