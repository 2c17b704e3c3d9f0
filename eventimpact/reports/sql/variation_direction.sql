SELECT *, CASE WHEN price_change_pct > 0 THEN 'green' ELSE 'red' END AS direction
FROM ticker_variation
