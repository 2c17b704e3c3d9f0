SELECT * FROM possible_bars
SEMI JOIN stg_race_results USING (constructor, race_date)
ANTI JOIN stg_ticker_data USING (constructor, race_date)
