SELECT DISTINCT ON (series, season, constructor, race_name, ticker)
    series, season, constructor, race_name, ticker, before_close, after_close, price_change_pct,
    best_position
FROM ticker_variation
ORDER BY race_date, round
