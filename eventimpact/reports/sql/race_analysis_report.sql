SELECT series, season, round, race_name, race_date, constructor, ticker,
    coalesce(t.display_name, constructor) AS display_name, best_position, currency,
    currency || printf(' %.2f', before_close) AS before_label,
    currency || printf(' %.2f', after_close) AS after_label,
    printf('%.2f%%', price_change_pct) AS change_label,
    avg(price_change_pct) OVER (
        PARTITION BY series, season, round, race_name, race_date, constructor
    ) AS team_avg_variation
FROM ticker_variation JOIN ticker_currency USING (ticker) LEFT JOIN teams t USING (constructor)
