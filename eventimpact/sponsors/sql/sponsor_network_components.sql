WITH RECURSIVE neighbours AS (
    SELECT DISTINCT a.constructor, b.constructor AS neighbour
    FROM sponsor_links a JOIN sponsor_links b USING (yfinance_ticker)
), reached(origin, constructor) AS (
    SELECT constructor, constructor FROM neighbours GROUP BY ALL HAVING min(neighbour) = constructor
    UNION
    SELECT origin, neighbour FROM reached JOIN neighbours USING (constructor)
), members AS (
    SELECT constructor, min(origin) AS component FROM reached GROUP BY ALL
)
SELECT DISTINCT constructor, component,
    count(DISTINCT constructor) OVER (PARTITION BY component) AS n_teams,
    count(DISTINCT yfinance_ticker) OVER (PARTITION BY component) AS n_tickers
FROM members JOIN sponsor_links USING (constructor)
