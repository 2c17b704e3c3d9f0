WITH races AS (
    SELECT payload_id, series, unnest(json_extract(body, '$.MRData.RaceTable.Races[*]')) AS race
    FROM current_bodies JOIN latest_completed_round USING (series, season)
    WHERE endpoint = 'results' AND round BETWEEN 1 AND latest_round
), finishers AS (
    SELECT payload_id, series, race ->> 'season' AS season, race ->> 'round' AS round,
        race ->> 'raceName' AS race_name, race ->> 'date' AS date,
        unnest(json_extract(race, '$.Results[*]')) AS result
    FROM races
)
SELECT * EXCLUDE (result), result ->> '$.Driver.driverId' AS driver,
    result ->> '$.Constructor.constructorId' AS constructor, result ->> 'position' AS position
FROM finishers
