-- The win term fits the winners exactly, so the other two are a straight line through the rest.
WITH fits AS (
    SELECT season, count(*) AS n_rows, count(*) FILTER (won) AS n_won, n_rows - n_won AS n_lost,
        regr_intercept(y, x) FILTER (NOT won) AS a, regr_slope(y, x) FILTER (NOT won) AS b,
        regr_sxx(y, x) FILTER (NOT won) AS sxx, regr_syy(y, x) FILTER (NOT won) AS syy,
        avg(x) FILTER (NOT won) AS mean_x, avg(y) FILTER (won) AS mean_won,
        var_pop(y) FILTER (won) AS variance_won
    FROM (
        SELECT season, price_change_pct AS y, ln(best_position) AS x, best_position = 1 AS won
        FROM ticker_variation
        WHERE best_position >= 1 AND price_change_pct BETWEEN -50 AND 50
    )
    GROUP BY season
    HAVING n_rows > 3 AND n_won > 0 AND count(DISTINCT x) >= 3
), errors AS (
    SELECT *, greatest(syy - b * b * sxx + n_won * variance_won, 0) / (n_rows - 3) AS noise,
        1 / n_lost + mean_x * mean_x / sxx AS leverage
    FROM fits
)
SELECT season, unnest(['intercept', 'log_position', 'won']) AS term, n_rows,
    unnest([a, b, mean_won - a]) AS coefficient,
    sqrt(noise * unnest([leverage, 1 / sxx, leverage + 1 / n_won])) AS std_error
FROM errors
