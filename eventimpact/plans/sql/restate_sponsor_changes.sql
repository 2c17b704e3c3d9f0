WITH decided AS (
    SELECT e.yfinance_ticker AS ticker, t.constructor, race_date, edit_id, edit_kind, e.currency
    FROM (SELECT DISTINCT constructor, race_date FROM stg_race_results)
    JOIN teams t USING (constructor)
    JOIN valid_edits e ON e.constructor = display_name AND effective_date <= race_date
    QUALIFY row_number() OVER (
        PARTITION BY t.constructor, race_date, e.yfinance_ticker
        ORDER BY effective_date DESC, edit_id DESC
    ) = 1
), moved AS (
    SELECT ticker, constructor, race_date, edit_id, 'removed' AS outcome, ticker_date,
        ticker_close AS close
    FROM decided JOIN stg_ticker_data USING (ticker, constructor, race_date)
    WHERE edit_kind = 'delete'
    UNION ALL
    SELECT ticker, constructor, race_date, edit_id, 'added', ticker_date, close
    FROM decided
    ANTI JOIN stg_ticker_data USING (ticker, constructor, race_date)
    JOIN window_offsets ON race_weekday = isodow(race_date)
    JOIN scan_price_bars USING (ticker)
    WHERE edit_kind = 'upsert'
        AND ticker_date >= race_date - days_back AND ticker_date < race_date + days_ahead
), sides AS (
    SELECT ticker, constructor, race_date, edit_id, outcome, count(*) AS n_rows,
        list(close ORDER BY ticker_date DESC, close DESC) FILTER (ticker_date < race_date)
            AS earlier,
        list(close ORDER BY ticker_date, close DESC) FILTER (ticker_date > race_date) AS later
    FROM moved
    GROUP BY ALL
)
SELECT * EXCLUDE (earlier, later),
    (later[1] - earlier[1]) / nullif(earlier[1], 0) * 100 AS price_change_pct
FROM sides
