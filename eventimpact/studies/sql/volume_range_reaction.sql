SELECT ticker, constructor, race_date,
    avg(volume) FILTER (day_offset < 0) AS volume_before,
    avg(volume) FILTER (day_offset > 0) AS volume_after,
    volume_after / nullif(volume_before, 0) AS volume_ratio,
    avg((high - low) / low * 100) FILTER (day_offset < 0 AND 0 < low AND low <= high)
        AS range_before,
    avg((high - low) / low * 100) FILTER (day_offset > 0 AND 0 < low AND low <= high) AS range_after
FROM price_history
GROUP BY ticker, constructor, race_date
