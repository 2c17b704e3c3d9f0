SELECT date_trunc('month', race_date)::DATE AS race_month, if(move_pct > 0, 'gain', 'loss') AS side,
    row_number() OVER (
        PARTITION BY race_month, side ORDER BY abs(move_pct) DESC, ticker, race_date
    )::INT AS place,
    ticker, race_date, best_position, move_pct
FROM sponsor_race_moves
WHERE move_pct != 0
QUALIFY place <= 10
