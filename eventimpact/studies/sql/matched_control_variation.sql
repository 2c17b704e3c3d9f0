WITH sides AS (
    SELECT ticker, race_date,
        arg_max(b, ticker_date) FILTER (ticker_date < race_date) AS earlier,
        arg_min(close, ticker_date) FILTER (ticker_date > race_date) AS later_close
    FROM (SELECT DISTINCT race_date, start_date, end_date FROM event_sponsors)
    JOIN scan_price_bars b ON ticker_date >= start_date AND ticker_date < end_date
    WHERE close > 0
    GROUP BY ALL
), moves AS (
    SELECT ticker, race_date, earlier.exchange AS exchange, earlier.volume AS volume,
        (later_close - earlier.close) / earlier.close * 100 AS pct
    FROM sides
    WHERE pct IS NOT NULL AND earlier.exchange IS NOT NULL AND earlier.volume IS NOT NULL
), controls AS (
    SELECT * FROM moves m ANTI JOIN sponsors s ON s.yfinance_ticker = m.ticker
)
SELECT m.ticker, race_date, c.ticker AS control_ticker, m.pct AS sponsor_pct, c.pct AS control_pct,
    m.pct - c.pct AS excess_pct
FROM (SELECT * FROM moves SEMI JOIN event_sponsors USING (ticker, race_date)) m
JOIN controls c USING (race_date, exchange)
QUALIFY row_number() OVER (
    PARTITION BY m.ticker, race_date ORDER BY abs(m.volume::HUGEINT - c.volume), c.ticker
) = 1
