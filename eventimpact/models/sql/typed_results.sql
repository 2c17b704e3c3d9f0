-- Stored and landed results side by side, each value typed or null.
SELECT origin, payload_id, series,
    try_cast(regexp_extract(r.season, '^ *([0-9]{1,9}) *$', 1) AS INT) AS season,
    try_cast(regexp_extract(r.round, '^ *([0-9]{1,9}) *$', 1) AS INT) AS round,
    race_name,
    try_cast(regexp_extract(r.date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS race_date,
    driver, constructor,
    try_cast(regexp_extract(r.position, '^ *([0-9]{1,9}) *$', 1) AS INT) AS position,
    r.position IS NULL AS unplaced, loaded_on
FROM (
    SELECT 'store' AS origin, * FROM raw_race_results
    UNION ALL BY NAME
    SELECT 'feed' AS origin, * FROM flatten_results
) r
