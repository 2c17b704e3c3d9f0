SELECT ticker, date_trunc('week', ticker_date)::DATE AS week_start,
    arg_min(open, ticker_date) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, ticker_date) AS close, sum(volume)::BIGINT AS volume, count(*) AS n_days
FROM scan_price_bars
GROUP BY ALL
