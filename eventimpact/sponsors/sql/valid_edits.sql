SELECT DISTINCT * FROM sponsor_edits
WHERE edit_kind IN ('upsert', 'delete') AND effective_date IS NOT NULL
    AND constructor IS NOT NULL AND yfinance_ticker IS NOT NULL
