SELECT series, season, max(round) AS loaded_round
FROM typed_results
WHERE origin = 'store' AND season IS NOT NULL AND round IS NOT NULL
GROUP BY ALL
