SELECT series, round, race_date, constructor, ticker, place, best_position, currency,
    m.before_close, m.after_close, m.price_change_pct,
    ticker_date, ticker_open, high, low, ticker_close, volume
FROM scan_table_sql m
JOIN sponsor_leaderboard USING (series, season, round, race_name, race_date, constructor, ticker)
JOIN list_tickers USING (constructor, ticker)
JOIN price_history USING (ticker, constructor, race_date)
WHERE constructor = (SELECT min(constructor) FROM scan_table_sql)
