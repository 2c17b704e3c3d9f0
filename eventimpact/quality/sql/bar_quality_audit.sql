SELECT bar_id, ticker,
    CASE
        WHEN (isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)) IS NOT TRUE
            THEN 'missing_price'
        WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive'
        WHEN open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high THEN 'bad_range'
        WHEN (volume >= 0) IS NOT TRUE THEN 'bad_volume'
        WHEN time_zone IS NULL THEN 'unknown_exchange'
    END AS reason
FROM price_bars LEFT JOIN exchanges USING (exchange)
WHERE reason IS NOT NULL
