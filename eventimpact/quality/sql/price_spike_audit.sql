WITH closes AS (
    SELECT * FROM scan_price_bars WHERE close > 0
)
SELECT b.ticker, b.ticker_date, b.bar_id, p.close AS previous_close, b.close, n.close AS next_close
FROM closes b
ASOF JOIN closes p ON p.ticker = b.ticker AND b.ticker_date > p.ticker_date
ASOF JOIN closes n ON n.ticker = b.ticker AND b.ticker_date < n.ticker_date
WHERE (b.close >= 4 * p.close AND b.close >= 4 * n.close)
    OR (4 * b.close <= p.close AND 4 * b.close <= n.close)
