SELECT * FROM stg_ticker_data
QUALIFY row_number() OVER (
    PARTITION BY ticker, constructor, race_date, ticker_date
    ORDER BY ticker_close DESC, volume DESC, ticker_open DESC, high DESC, low DESC, currency DESC
) = 1
