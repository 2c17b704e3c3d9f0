WITH closes AS (
    SELECT ticker, exchange, ticker_date,
        lead(ticker_date) OVER (PARTITION BY ticker, exchange ORDER BY ticker_date) AS next_date
    FROM scan_price_bars
    WHERE exchange IS NOT NULL AND close IS NOT NULL
)
SELECT ticker, exchange, min(day) AS gap_start, max(day) AS gap_end, count(*) AS n_days
FROM closes JOIN (SELECT DISTINCT exchange, ticker_date AS day FROM closes) USING (exchange)
WHERE day > ticker_date AND day < next_date
GROUP BY ticker, exchange, ticker_date
