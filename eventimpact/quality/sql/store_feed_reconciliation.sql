WITH compared AS (
    SELECT constructor, race_date,
        s.ticker IS NOT NULL AS in_store, f.ticker IS NOT NULL AS in_feed,
        (s.ticker_open, s.ticker_close, s.high, s.low, s.volume)
            IS NOT DISTINCT FROM (f.open, f.close, f.high, f.low, f.volume) AS same
    FROM compact_ticker_data s
    FULL JOIN event_window_join f USING (ticker, constructor, race_date, ticker_date)
)
SELECT constructor, race_date, count(*) FILTER (in_store AND in_feed AND same) AS n_equal,
    count(*) FILTER (in_store AND in_feed AND NOT same) AS n_different,
    count(*) FILTER (NOT in_feed) AS n_store_only, count(*) FILTER (NOT in_store) AS n_feed_only
FROM compared
GROUP BY ALL
HAVING bool_or(in_store) AND bool_or(in_feed)
