"""Explicit schemas for the source tables. Schema inference is never used."""

SOURCE_SCHEMAS = {
    "api_payloads": (
        "payload_id bigint, series string, endpoint string, season int, round int, "
        "fetched_at timestamp, http_status int, body string"
    ),
    "price_bars": (
        "bar_id bigint, ticker string, exchange string, bar_ts timestamp, open double, "
        "high double, low double, close double, volume bigint, fetched_at timestamp"
    ),
    "sponsors": (
        "line_no bigint, constructor string, sponsor string, ticker string, exchange string, "
        "yfinance_ticker string, currency string"
    ),
    "sponsor_edits": (
        "edit_id bigint, effective_date date, edit_kind string, constructor string, "
        "sponsor string, ticker string, exchange string, yfinance_ticker string, currency string"
    ),
    "sponsor_leads": "lead_id bigint, constructor string, sponsor string",
    "teams": "constructor string, display_name string",
    "exchanges": "exchange string, time_zone string, currency string",
    "raw_race_results": (
        "series string, season string, round string, race_name string, date string, "
        "driver string, constructor string, position string, loaded_on date"
    ),
    "raw_ticker_data": (
        "ticker string, constructor string, race_date string, date timestamp_ntz, "
        "currency string, open double, close double, high double, low double, volume bigint"
    ),
}
