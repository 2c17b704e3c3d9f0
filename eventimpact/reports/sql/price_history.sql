SELECT ticker, constructor, race_date, ticker_date, ticker_open, high, low, ticker_close, volume,
    (sign(ticker_date - race_date) * row_number() OVER (
        PARTITION BY ticker, constructor, race_date, sign(ticker_date - race_date)
        ORDER BY abs(ticker_date - race_date)
    ))::INT AS day_offset,
    min(ticker_date) OVER history AS first_date, max(ticker_date) OVER history AS last_date
FROM compact_ticker_data
WINDOW history AS (PARTITION BY ticker, constructor, race_date)
