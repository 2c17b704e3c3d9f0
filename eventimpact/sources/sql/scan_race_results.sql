SELECT payload_id, series, season AS asked_season, round AS asked_round,
    race ->> 'season' AS season, race ->> 'round' AS round, race ->> 'raceName' AS race_name,
    race ->> 'date' AS date, coalesce(json_array_length(race, '$.Results'), 0)::INT AS n_results
FROM (
    SELECT *, unnest(json_extract(body, '$.MRData.RaceTable.Races[*]')) AS race
    FROM current_bodies
    WHERE endpoint = 'results'
)
