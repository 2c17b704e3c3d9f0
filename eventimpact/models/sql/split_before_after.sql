SELECT *, 'before' AS side FROM stg_ticker_data WHERE ticker_date < race_date
UNION ALL
SELECT *, 'after' FROM stg_ticker_data WHERE ticker_date > race_date
