WITH finishes AS (
    SELECT series, season, constructor, race_date, min(position) AS finish
    FROM stg_race_results
    WHERE position IS NOT NULL
    GROUP BY ALL
), form AS (
    SELECT f.*, avg(earlier.finish) AS usual
    FROM finishes f JOIN finishes earlier USING (series, season, constructor)
    WHERE earlier.race_date < f.race_date
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT season,
    CASE
        WHEN 2 * finish <= usual THEN 'better' WHEN finish >= 2 * usual THEN 'worse' ELSE 'expected'
    END AS surprise,
    count(*) AS n_rows, avg(price_change_pct) AS avg_variation,
    count(*) FILTER (price_change_pct > 0) / count(*) AS share_up
FROM ticker_variation JOIN form USING (series, season, constructor, race_date)
WHERE price_change_pct IS NOT NULL
GROUP BY ALL
