SELECT ticker, count(*) AS n_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM raw_ticker_data
GROUP BY ticker
QUALIFY n_rows >= 0.004 * total_rows
