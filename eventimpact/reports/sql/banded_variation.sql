SELECT *, CASE
    WHEN best_position = 1 THEN 'win'
    WHEN best_position IN (2, 3) THEN 'podium'
    WHEN best_position BETWEEN 4 AND 10 THEN 'top_ten'
    WHEN best_position IS NOT NULL THEN 'other'
    ELSE 'unplaced'
END AS finish
FROM ticker_variation
