SELECT table_name, date_trunc('month', race_date)::DATE AS month, count(*) AS n_rows
FROM (
    SELECT 'stg_race_results' AS table_name, race_date FROM stg_race_results
    UNION ALL
    SELECT 'stg_ticker_data', race_date FROM stg_ticker_data
    UNION ALL
    SELECT 'ticker_variation', race_date FROM ticker_variation
)
GROUP BY ALL
