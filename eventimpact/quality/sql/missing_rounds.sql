WITH due AS (
    SELECT series, season, round FROM scan_race_calendar WHERE round BETWEEN 1 AND latest_round
    EXCEPT
    SELECT series, season, round FROM api_payloads SEMI JOIN flatten_results USING (payload_id)
)
SELECT series, season, round, count(payload_id) AS n_attempts,
    CASE
        WHEN n_attempts = 0 THEN 'never_asked'
        WHEN bool_or(verdict = 'current') THEN 'empty'
        ELSE 'failed'
    END AS reason
FROM due
LEFT JOIN (SELECT * FROM select_payloads WHERE endpoint = 'results') USING (series, season, round)
GROUP BY series, season, round
