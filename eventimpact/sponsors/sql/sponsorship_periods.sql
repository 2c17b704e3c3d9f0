WITH decisions AS (
    SELECT constructor, yfinance_ticker, effective_date, arg_max(edit_kind, edit_id) AS kind
    FROM valid_edits
    GROUP BY ALL
), starts AS (
    SELECT constructor, yfinance_ticker, effective_date FROM decisions WHERE kind = 'upsert'
    UNION
    SELECT * FROM (SELECT *, DATE '1900-01-01' AS effective_date FROM sponsor_links)
    ANTI JOIN decisions USING (constructor, yfinance_ticker, effective_date)
), spans AS (
    SELECT s.*, min(d.effective_date) AS valid_to
    FROM starts s LEFT JOIN decisions d
        ON d.constructor = s.constructor AND d.yfinance_ticker = s.yfinance_ticker
        AND d.kind = 'delete' AND d.effective_date > s.effective_date
    GROUP BY ALL
)
SELECT constructor, yfinance_ticker, min(effective_date) AS valid_from, valid_to
FROM spans
GROUP BY ALL
