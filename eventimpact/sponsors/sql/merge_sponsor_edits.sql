WITH last_edits AS (
    SELECT DISTINCT ON (constructor, yfinance_ticker) *
    FROM valid_edits
    WHERE effective_date <= DATE '2026-09-27'
    ORDER BY effective_date DESC, edit_id DESC
), first_lines AS (
    SELECT DISTINCT ON (constructor, yfinance_ticker) *
    FROM sponsors JOIN sponsor_links USING (constructor, yfinance_ticker)
    ORDER BY line_no
)
SELECT constructor, yfinance_ticker, sponsor, ticker, exchange, currency, edit_id
FROM last_edits
WHERE edit_kind = 'upsert'
UNION ALL
SELECT constructor, yfinance_ticker, sponsor, ticker, exchange, currency, NULL
FROM first_lines ANTI JOIN last_edits USING (constructor, yfinance_ticker)
