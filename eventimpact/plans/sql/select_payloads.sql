WITH tested AS (
    SELECT payload_id, series, lower(endpoint) AS endpoint, season, round, fetched_at,
        CASE
            WHEN lower(endpoint) NOT IN ('races', 'results', 'constructors') THEN 'bad_endpoint'
            WHEN season > 2026 THEN 'future_year'
            WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
            WHEN json_type(
                CASE WHEN json_valid(body) THEN body END,
                if(lower(endpoint) = 'constructors',
                   '$.MRData.ConstructorTable.Constructors', '$.MRData.RaceTable.Races')
            ) IS DISTINCT FROM 'ARRAY' THEN 'bad_body'
        END AS fault
    FROM api_payloads
)
SELECT payload_id, series, endpoint, season, round,
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN EXISTS (
            SELECT 1 FROM tested later
            WHERE later.fault IS NULL AND later.series = t.series AND later.endpoint = t.endpoint
                AND later.season = t.season AND later.round IS NOT DISTINCT FROM t.round
                AND (later.fetched_at, later.payload_id) > (t.fetched_at, t.payload_id)
        ) THEN 'superseded'
        ELSE 'current'
    END AS verdict
FROM tested t
