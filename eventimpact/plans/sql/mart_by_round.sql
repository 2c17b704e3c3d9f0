SELECT *, row_number() OVER (
    PARTITION BY season ORDER BY round, race_date, series, race_name, constructor, ticker
) AS row_no
FROM ticker_variation
