SELECT ticker, constructor, race_date, before_close, after_close,
    (after_close - before_close) / nullif(before_close, 0) * 100 AS price_change_pct
FROM asof_before JOIN asof_after USING (ticker, constructor, race_date)
