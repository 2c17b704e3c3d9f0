SELECT * FROM flatten_prices_legacy
