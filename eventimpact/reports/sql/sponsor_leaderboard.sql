SELECT * EXCLUDE (best_position, direction),
    row_number() OVER (
        PARTITION BY series, season, race_name, constructor
        ORDER BY round(price_change_pct, 9) DESC NULLS LAST, ticker, race_date, round
    )::INT AS place,
    direction
FROM variation_direction
