SELECT *, row_number() OVER (
    PARTITION BY series, season, constructor ORDER BY round, race_name
)::INT AS place
FROM (
    SELECT series, season, constructor, race_name, min(round) AS round, min(race_date) AS race_date
    FROM ticker_variation
    GROUP BY ALL
)
