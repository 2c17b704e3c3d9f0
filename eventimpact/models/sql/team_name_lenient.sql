SELECT r.*, coalesce(t.display_name, r.constructor) AS display_name
FROM stg_race_results r LEFT JOIN teams t USING (constructor)
