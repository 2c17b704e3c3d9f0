SELECT b.ticker, ticker_date, count(*) AS n_deliveries,
    first(if(isfinite(close), close, NULL) ORDER BY fetched_at, bar_id) AS first_close,
    last(if(isfinite(close), close, NULL) ORDER BY fetched_at, bar_id) AS last_close,
    max(fetched_at) AS restated_at
FROM price_bars b JOIN trading_date USING (bar_id)
GROUP BY ALL
HAVING first_close IS DISTINCT FROM last_close
