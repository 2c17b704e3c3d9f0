SELECT bar_id, ticker, exchange, timezone(coalesce(z.name, 'UTC'), bar_ts)::DATE AS ticker_date
FROM price_bars
LEFT JOIN exchanges USING (exchange)
LEFT JOIN pg_timezone_names() z ON z.name = time_zone
