SELECT series, season, round, race_name, race_date, constructor, ticker, best_position,
    before_close, after_close, price_change_pct
FROM best_position JOIN pct_change USING (constructor, race_date)
