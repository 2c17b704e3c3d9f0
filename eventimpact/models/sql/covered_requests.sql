SELECT ticker, constructor, race_date, display_name, start_date, end_date, count(*) AS n_bars,
    bool_or(ticker_date < race_date) AND bool_or(ticker_date > race_date) AS two_sided
FROM event_sponsors JOIN event_window_join USING (ticker, constructor, race_date)
GROUP BY ALL
