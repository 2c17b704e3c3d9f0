SELECT ticker, year(race_date)::INT AS race_year, count(*) AS n_moves,
    count(*) FILTER (best_position = 1) AS n_wins, avg(move_pct) AS avg_move,
    avg(move_pct) FILTER (best_position = 1) AS avg_win_move,
    count(*) FILTER (move_pct > 0) / count(*) AS share_up, product(1 + move_pct / 100) AS growth
FROM sponsor_race_moves
GROUP BY ALL
