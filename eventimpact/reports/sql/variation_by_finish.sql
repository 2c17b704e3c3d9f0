SELECT season, finish, count(*) AS n_rows, avg(price_change_pct) AS avg_variation,
    median(price_change_pct) AS median_variation, stddev_samp(price_change_pct) AS stddev_variation,
    count(*) FILTER (price_change_pct > 0) / count(*) AS share_up
FROM banded_variation
WHERE price_change_pct IS NOT NULL
GROUP BY ALL
