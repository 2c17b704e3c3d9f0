WITH utc_bars AS (
    SELECT ticker, timezone('UTC', bar_ts)::DATE AS ticker_date,
        if(isfinite(close), close, NULL) AS close
    FROM price_bars
    QUALIFY row_number() OVER (
        PARTITION BY ticker, ticker_date ORDER BY fetched_at DESC, bar_id DESC
    ) = 1
)
SELECT r.ticker, r.constructor, r.race_date,
    if(lb.ticker_date >= start_date, lb.close, NULL) AS local_before,
    if(la.ticker_date < end_date, la.close, NULL) AS local_after,
    if(ub.ticker_date >= start_date, ub.close, NULL) AS utc_before,
    if(ua.ticker_date < end_date, ua.close, NULL) AS utc_after
FROM event_sponsors r
ASOF LEFT JOIN scan_price_bars lb ON lb.ticker = r.ticker AND r.race_date > lb.ticker_date
ASOF LEFT JOIN scan_price_bars la ON la.ticker = r.ticker AND r.race_date < la.ticker_date
ASOF LEFT JOIN utc_bars ub ON ub.ticker = r.ticker AND r.race_date > ub.ticker_date
ASOF LEFT JOIN utc_bars ua ON ua.ticker = r.ticker AND r.race_date < ua.ticker_date
WHERE local_before IS DISTINCT FROM utc_before OR local_after IS DISTINCT FROM utc_after
