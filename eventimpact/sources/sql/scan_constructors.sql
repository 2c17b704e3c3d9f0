WITH entries AS (
    SELECT series, season, team ->> 'constructorId' AS constructor, team ->> 'name' AS name
    FROM (
        SELECT *, unnest(json_extract(body, '$.MRData.ConstructorTable.Constructors[*]')) AS team
        FROM current_bodies
        WHERE endpoint = 'constructors' AND round IS NULL
    )
)
SELECT series, season, constructor, min(name) AS feed_name, display_name
FROM entries LEFT JOIN teams USING (constructor)
WHERE constructor IS NOT NULL
GROUP BY ALL
