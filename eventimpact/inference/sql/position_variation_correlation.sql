WITH placed AS (
    SELECT series, season, best_position, price_change_pct, round(price_change_pct, 9) + 0 AS change
    FROM ticker_variation
    WHERE best_position IS NOT NULL AND price_change_pct IS NOT NULL
), ranked AS (
    SELECT *, (rank() OVER by_position + count(*) OVER by_position) / 2 AS position_rank,
        (rank() OVER by_change + count(*) OVER by_change) / 2 AS change_rank
    FROM placed
    WINDOW by_position AS (PARTITION BY series, season ORDER BY best_position),
        by_change AS (PARTITION BY series, season ORDER BY change)
)
SELECT series, season, count(*) AS n_rows,
    CASE WHEN n_rows >= 3 AND count(DISTINCT best_position) > 1 AND count(DISTINCT change) > 1
        THEN corr(best_position, price_change_pct)
    END AS pearson,
    CASE WHEN n_rows >= 3 AND count(DISTINCT best_position) > 1 AND count(DISTINCT change) > 1
        THEN corr(position_rank, change_rank)
    END AS spearman
FROM ranked
GROUP BY series, season
