WITH results AS (
    SELECT * FROM accepted_results WHERE origin = 'feed'
), prices AS (
    SELECT * FROM event_window_join
), sides AS (
    SELECT ticker, constructor, race_date,
        list(close ORDER BY ticker_date DESC, close DESC) FILTER (ticker_date < race_date)
            AS earlier,
        list(close ORDER BY ticker_date, close DESC) FILTER (ticker_date > race_date) AS later
    FROM prices
    GROUP BY ALL
)
SELECT series, season, round, race_name, race_date, constructor, ticker,
    min(position) AS best_position, earlier[1] AS before_close, later[1] AS after_close,
    (later[1] - earlier[1]) / nullif(earlier[1], 0) * 100 AS price_change_pct
FROM results JOIN sides USING (constructor, race_date)
WHERE len(earlier) > 0 AND len(later) > 0
GROUP BY ALL
