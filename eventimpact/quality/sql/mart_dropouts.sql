WITH days AS (
    SELECT ticker, constructor, race_date, count(DISTINCT ticker_date) AS n_days
    FROM stg_ticker_data
    GROUP BY ALL
)
SELECT ticker, constructor, race_date,
    CASE
        WHEN raced IS NULL THEN 'no_result'
        WHEN before_date IS NULL THEN 'no_before'
        WHEN after_date IS NULL THEN 'no_after'
        WHEN before_close IS NULL OR after_close IS NULL THEN 'null_close'
        ELSE 'zero_before'
    END AS reason,
    n_days
FROM days
JOIN stream_event_closes USING (ticker, constructor, race_date)
LEFT JOIN (SELECT DISTINCT constructor, race_date, true AS raced FROM stg_race_results)
    USING (constructor, race_date)
ANTI JOIN (SELECT * FROM ticker_variation WHERE price_change_pct IS NOT NULL)
    USING (ticker, constructor, race_date)
