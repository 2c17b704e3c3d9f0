-- Calendar days from a race to the fifth weekday before it and the sixth after, found by counting.
SELECT race_weekday,
    list(n ORDER BY n) FILTER ((race_weekday - 1 - n + 21) % 7 < 5)[5]::INT AS days_back,
    list(n ORDER BY n) FILTER ((race_weekday - 1 + n) % 7 < 5)[6]::INT AS days_ahead
FROM (SELECT race_weekday, unnest(range(1, 15)) AS n FROM range(1, 8) weekdays(race_weekday))
GROUP BY ALL
