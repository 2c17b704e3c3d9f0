SELECT table_name,
    date_trunc('month', try_cast(regexp_extract(day, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE))::DATE
        AS month,
    count(*) AS n_rows
FROM (
    SELECT 'raw_race_results' AS table_name, date AS day FROM raw_race_results
    UNION ALL
    SELECT 'raw_ticker_data', race_date FROM raw_ticker_data
)
GROUP BY ALL
