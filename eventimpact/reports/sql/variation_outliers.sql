WITH centres AS (
    SELECT ticker, median(move_pct) AS typical_move
    FROM sponsor_race_moves
    GROUP BY ticker
    HAVING count(*) >= 8
), spreads AS (
    SELECT ticker, typical_move, median(abs(move_pct - typical_move)) AS spread
    FROM sponsor_race_moves JOIN centres USING (ticker)
    GROUP BY ALL
)
SELECT ticker, race_date, move_pct, typical_move, spread,
    0.6745 * (move_pct - typical_move) / spread AS score
FROM sponsor_race_moves JOIN spreads USING (ticker)
WHERE spread > 0 AND abs(score) > 3.5
