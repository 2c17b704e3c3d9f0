WITH new_payloads AS (
    SELECT payload_id
    FROM api_payloads LEFT JOIN last_loaded_round USING (series, season)
    WHERE round > coalesce(loaded_round, 0)
), loaded AS (
    SELECT * REPLACE (coalesce(loaded_on, DATE '2026-09-27') AS loaded_on)
    FROM accepted_results WHERE origin = 'store' OR payload_id IN (FROM new_payloads)
), corrections AS (
    SELECT f.* REPLACE (latest AS loaded_on)
    FROM accepted_results f
    JOIN (SELECT series, season, round, max(loaded_on) AS latest FROM loaded GROUP BY ALL)
        USING (series, season, round)
    WHERE origin = 'feed'
), results AS (
    SELECT * FROM loaded ANTI JOIN corrections USING (series, season, round)
    UNION ALL
    SELECT * FROM corrections
), appended AS (
    SELECT ticker, constructor, race_date, ticker_date, ticker_close AS close FROM stg_ticker_data
    UNION ALL
    SELECT ticker, constructor, race_date, ticker_date, close
    FROM possible_bars
    SEMI JOIN (SELECT * FROM typed_results JOIN new_payloads USING (payload_id))
        USING (constructor, race_date)
), unpriced_or_open AS (
    SELECT constructor, race_date FROM results ANTI JOIN appended USING (constructor, race_date)
    UNION
    SELECT constructor, race_date
    FROM results JOIN window_offsets ON race_weekday = isodow(race_date)
    GROUP BY constructor, race_date, days_ahead
    HAVING max(loaded_on) < race_date + days_ahead
), fetched AS (
    SELECT ticker, constructor, race_date, ticker_date, close
    FROM possible_bars SEMI JOIN unpriced_or_open USING (constructor, race_date)
), sides AS (
    SELECT ticker, constructor, race_date,
        list(close ORDER BY ticker_date DESC, close DESC) FILTER (ticker_date < race_date)
            AS earlier,
        list(close ORDER BY ticker_date, close DESC) FILTER (ticker_date > race_date) AS later
    FROM (
        SELECT * FROM appended ANTI JOIN fetched USING (ticker, constructor, race_date, ticker_date)
        UNION ALL
        SELECT * FROM fetched
    )
    GROUP BY ALL
), updated AS (
    SELECT series, season, round, race_name, race_date, constructor, ticker,
        min(position) AS best_position, earlier[1] AS before_close, later[1] AS after_close,
        (later[1] - earlier[1]) / nullif(earlier[1], 0) * 100 AS price_change_pct
    FROM results JOIN sides USING (constructor, race_date)
    WHERE len(earlier) > 0 AND len(later) > 0
    GROUP BY ALL
), differing AS (
    SELECT *, true AS is_new FROM (FROM updated EXCEPT FROM ticker_variation)
    UNION ALL
    SELECT *, false FROM (FROM ticker_variation EXCEPT FROM updated)
)
SELECT series, season, round, race_name, race_date, constructor, ticker,
    if(count(*) = 2, 'updated', if(bool_or(is_new), 'inserted', 'deleted')) AS outcome,
    max(best_position) FILTER (NOT is_new) AS old_position,
    max(best_position) FILTER (is_new) AS new_position,
    max(price_change_pct) FILTER (NOT is_new) AS old_change_pct,
    max(price_change_pct) FILTER (is_new) AS new_change_pct
FROM differing
GROUP BY ALL
