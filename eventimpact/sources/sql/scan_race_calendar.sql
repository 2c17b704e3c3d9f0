WITH entries AS (
    SELECT series, season, unnest(json_extract(body, '$.MRData.RaceTable.Races[*]')) AS race
    FROM current_bodies
    WHERE endpoint = 'races' AND round IS NULL
), races AS (
    SELECT DISTINCT series, season,
        try_cast(regexp_extract(race ->> 'round', '^ *([0-9]{1,9}) *$', 1) AS INT) AS round,
        race ->> 'raceName' AS race_name,
        try_cast(regexp_extract(race ->> 'date', '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS race_date
    FROM entries
)
SELECT *, race_date <= DATE '2026-09-27' AS completed,
    coalesce(max(round) FILTER (completed) OVER (PARTITION BY series, season), 0) AS latest_round
FROM races
WHERE round IS NOT NULL AND race_date IS NOT NULL
