SELECT b.ticker, ticker_date, bar_id, b.exchange,
    if(isfinite(open), open, NULL) AS open, if(isfinite(high), high, NULL) AS high,
    if(isfinite(low), low, NULL) AS low, if(isfinite(close), close, NULL) AS close, volume
FROM price_bars b JOIN trading_date USING (bar_id)
QUALIFY row_number() OVER (
    PARTITION BY b.ticker, ticker_date ORDER BY fetched_at DESC, bar_id DESC
) = 1
