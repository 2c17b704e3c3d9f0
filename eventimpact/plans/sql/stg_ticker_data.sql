SELECT ticker, constructor, try_cast(race_date AS DATE) AS race_date, date::DATE AS ticker_date,
    currency,
    if(isfinite(open), open, NULL) AS ticker_open, if(isfinite(close), close, NULL) AS ticker_close,
    if(isfinite(high), high, NULL) AS high, if(isfinite(low), low, NULL) AS low, volume
FROM raw_ticker_data r
WHERE regexp_full_match(r.race_date, ' *\d{4}-\d\d-\d\d *')
    AND try_cast(r.race_date AS DATE) IS NOT NULL
