WITH failures AS (
    SELECT series, fetched_at, http_status,
        epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (
            PARTITION BY series ORDER BY fetched_at
        ) > 1800000000 AS starts
    FROM api_payloads
    WHERE (http_status BETWEEN 200 AND 299) IS NOT TRUE
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY series ORDER BY fetched_at) AS outage
    FROM failures
)
SELECT series, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS n_failures,
    count(*) FILTER (http_status = 429) AS n_throttled
FROM numbered
GROUP BY series, outage
