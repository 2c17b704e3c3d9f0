WITH early AS (
    SELECT constructor, race_date
    FROM accepted_results JOIN window_offsets ON race_weekday = isodow(race_date)
    WHERE origin = 'store'
    GROUP BY constructor, race_date, days_ahead
    HAVING max(loaded_on) < race_date + days_ahead
)
SELECT b.*, if(s.ticker IS NULL, 'inserted', 'updated') AS outcome
FROM possible_bars b
SEMI JOIN early USING (constructor, race_date)
LEFT JOIN compact_ticker_data s USING (ticker, constructor, race_date, ticker_date)
