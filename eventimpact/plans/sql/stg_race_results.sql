SELECT series, try_cast(season AS INT) AS season, try_cast(round AS INT) AS round, race_name,
    try_cast(date AS DATE) AS race_date, driver, constructor, try_cast(position AS INT) AS position
FROM raw_race_results r
WHERE regexp_full_match(r.season, ' *[0-9]{1,9} *')
    AND regexp_full_match(r.round, ' *[0-9]{1,9} *')
    AND regexp_full_match(r.date, ' *\d{4}-\d\d-\d\d *') AND race_date IS NOT NULL
    AND (r.position IS NULL OR regexp_full_match(r.position, ' *[0-9]{1,9} *'))
