SELECT finish, day_offset, count(*) AS n_bars, avg(path_pct) AS avg_path_pct,
    count(*) FILTER (path_pct > 0) / count(*) AS share_up
FROM path_points
GROUP BY ALL
