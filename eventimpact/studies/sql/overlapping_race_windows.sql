WITH races AS (
    SELECT ticker, race_date, count(DISTINCT constructor) AS n_teams
    FROM stg_ticker_data
    GROUP BY ALL
), compared AS (
    SELECT r.*, o.n_teams AS other_teams, o.race_date - r.race_date AS days,
        days >= -days_back AND days < days_ahead AS inside
    FROM races r
    JOIN window_offsets ON race_weekday = isodow(r.race_date)
    LEFT JOIN races o ON o.ticker = r.ticker AND o.race_date != r.race_date
)
SELECT ticker, race_date, n_teams, count(*) FILTER (inside) AS n_other_dates,
    coalesce(sum(other_teams) FILTER (inside), 0)::BIGINT AS n_other_histories,
    min(abs(days))::INT AS nearest_days
FROM compared
GROUP BY ALL
