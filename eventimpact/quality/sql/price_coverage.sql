SELECT constructor, race_date, count(*) AS n_requests, count(c.n_bars) AS n_covered,
    count(*) FILTER (two_sided) AS n_two_sided, coalesce(sum(c.n_bars), 0)::BIGINT AS n_bars
FROM event_sponsors LEFT JOIN covered_requests c USING (ticker, constructor, race_date)
GROUP BY ALL
