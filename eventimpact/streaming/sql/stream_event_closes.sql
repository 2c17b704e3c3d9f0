SELECT ticker, constructor, race_date, before_date, before_close, after_date, after_close,
    (after_close - before_close) / nullif(before_close, 0) * 100 AS price_change_pct
FROM history_bounds
LEFT JOIN asof_before USING (ticker, constructor, race_date)
LEFT JOIN asof_after USING (ticker, constructor, race_date)
