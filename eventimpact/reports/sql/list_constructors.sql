SELECT constructor, coalesce(t.display_name, constructor) AS display_name,
    row_number() OVER (ORDER BY constructor) AS place
FROM (SELECT DISTINCT constructor FROM ticker_variation) LEFT JOIN teams t USING (constructor)
