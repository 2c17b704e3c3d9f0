WITH days AS (
    SELECT ticker, day, count(*) FILTER (day = start_date) AS n_starting
    FROM (
        SELECT *, unnest(range(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
        FROM event_sponsors
    )
    GROUP BY ALL
)
SELECT ticker, min(day) AS start_date, max(day) + 1 AS end_date,
    sum(n_starting)::BIGINT AS n_requests
FROM (SELECT *, day - row_number() OVER (PARTITION BY ticker ORDER BY day)::INT AS run FROM days)
GROUP BY ticker, run
