WITH changes AS (
    SELECT constructor, yfinance_ticker AS ticker, unnest(['start', 'end']) AS kind,
        unnest([valid_from, valid_to]) AS effective_date
    FROM sponsorship_periods
)
SELECT c.*, b.close AS before_close, a.close AS after_close,
    (a.close - b.close) / nullif(b.close, 0) * 100 AS price_change_pct
FROM changes c
JOIN window_offsets ON race_weekday = isodow(effective_date)
ASOF JOIN scan_price_bars b ON b.ticker = c.ticker AND effective_date > b.ticker_date
ASOF JOIN scan_price_bars a ON a.ticker = c.ticker AND effective_date < a.ticker_date
WHERE effective_date > DATE '1900-01-01'
    AND b.ticker_date >= effective_date - days_back AND a.ticker_date < effective_date + days_ahead
