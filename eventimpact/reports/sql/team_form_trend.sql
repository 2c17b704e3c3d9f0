WITH races AS (
    SELECT series, constructor, race_date, min(best_position) AS best_position,
        avg(price_change_pct) AS race_avg
    FROM ticker_variation
    WHERE price_change_pct IS NOT NULL
    GROUP BY ALL
), trend AS (
    SELECT *, lag(best_position) OVER team - best_position AS places_gained,
        avg(race_avg) OVER (team ROWS 4 PRECEDING) AS moving_avg,
        count(*) FILTER (round(race_avg, 9) <= 0) OVER team AS breaks
    FROM races
    WINDOW team AS (PARTITION BY series, constructor ORDER BY race_date)
)
SELECT * EXCLUDE (breaks), count(*) FILTER (round(race_avg, 9) > 0) OVER (
    PARTITION BY series, constructor, breaks ORDER BY race_date
)::INT AS up_streak
FROM trend
