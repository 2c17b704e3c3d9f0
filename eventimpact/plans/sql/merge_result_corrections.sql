WITH shared_races AS (
    SELECT series, season, round
    FROM accepted_results
    GROUP BY ALL
    HAVING count(DISTINCT origin) = 2
), lowest AS (
    SELECT origin, series, season, round, driver, min(position) AS position
    FROM accepted_results JOIN shared_races USING (series, season, round)
    WHERE driver IS NOT NULL
    GROUP BY ALL
)
SELECT series, season, round, driver, o.position AS old_position, n.position AS new_position,
    CASE WHEN o.origin IS NULL THEN 'added' WHEN n.origin IS NULL THEN 'removed' ELSE 'moved' END
        AS outcome
FROM (SELECT * FROM lowest WHERE origin = 'store') o
FULL JOIN (SELECT * FROM lowest WHERE origin = 'feed') n USING (series, season, round, driver)
WHERE outcome != 'moved' OR o.position IS DISTINCT FROM n.position
