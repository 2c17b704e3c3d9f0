WITH kinds AS (
    SELECT ticker, EXISTS (
            SELECT 1 FROM event_sponsors e
            WHERE e.ticker = r.ticker AND r.previous_date <= race_date AND race_date < r.ticker_date
        ) AS is_race,
        count(*) AS n, avg(return_pct) AS mean, var_samp(return_pct) AS variance,
        min(return_pct) < max(return_pct) AS varies
    FROM daily_returns r
    GROUP BY 1, 2
    HAVING n >= 2
)
SELECT ticker, r.n AS n_race, o.n AS n_ordinary, r.mean AS avg_race, o.mean AS avg_ordinary,
    CASE WHEN r.varies OR o.varies
        THEN (r.mean - o.mean) / sqrt(r.variance / r.n + o.variance / o.n)
    END AS t_stat
FROM kinds r JOIN kinds o USING (ticker)
WHERE r.is_race AND NOT o.is_race
