SELECT r.*, ticker, before_close, after_close
FROM stg_race_results r JOIN pct_change USING (constructor, race_date)
