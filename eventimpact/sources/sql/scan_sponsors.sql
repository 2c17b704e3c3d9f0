SELECT line_no, nullif(constructor, '') AS constructor, nullif(sponsor, '') AS sponsor,
    nullif(ticker, '') AS ticker, nullif(exchange, '') AS exchange,
    nullif(yfinance_ticker, '') AS yfinance_ticker, nullif(currency, '') AS currency
FROM sponsors
