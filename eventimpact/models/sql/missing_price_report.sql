SELECT * EXCLUDE (currency)
FROM event_sponsors ANTI JOIN event_window_join USING (ticker, constructor, race_date)
