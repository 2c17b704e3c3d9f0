WITH entries AS (
    SELECT v.series, v.season, fetched_at, payload_id, if(json_valid(body), body, NULL) AS answer,
        unnest(json_extract(answer, '$.MRData.RaceTable.Races[*]')) AS race
    FROM select_payloads v JOIN api_payloads USING (payload_id)
    WHERE verdict IN ('current', 'superseded') AND v.endpoint = 'races' AND v.round IS NULL
), listings AS (
    SELECT *, try_cast(regexp_extract(race ->> 'round', '^ *([0-9]{1,9}) *$', 1) AS INT) AS round,
        try_cast(regexp_extract(race ->> 'date', '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS day
    FROM entries
)
SELECT series, season, round, first(day ORDER BY fetched_at, payload_id, day) AS first_date,
    last(day ORDER BY fetched_at, payload_id, day) AS race_date,
    (race_date - first_date)::INT AS days_moved
FROM listings
WHERE round IS NOT NULL AND day IS NOT NULL
GROUP BY series, season, round
HAVING days_moved != 0
