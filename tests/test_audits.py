"""Tests for the data quality audits, using small boundary cases."""

import math
from datetime import date

from eventimpact.models.requests import with_event_window
from eventimpact.models.tables import STAGED_PRICES
from eventimpact.quality import feed, queries, sponsor_list, stored
from tests.builders import (
    make_calendar_payload,
    make_price_bar,
    make_df,
    utc_timestamp,
    write_source_tables,
    race,
    make_results_payload,
    make_source_df,
    make_sponsor_row,
    make_example_tables,
)
from tests.support import assert_rows

BARS_SCHEMA = (
    "ticker string, ticker_date date, close double, exchange string, bar_id bigint"
)


def march_date(day):
    return date(2026, 3, day)


def make_bars_df(spark, **closes_by_ticker):
    rows = [
        (t, march_date(n), close, "X", n)
        for t, closes in closes_by_ticker.items()
        for n, close in closes.items()
    ]
    return make_df(spark, BARS_SCHEMA, rows)


def make_prices_df(spark, team="red", **closes_by_ticker):
    rows = [
        (ticker, team, march_date(8), march_date(n), "USD", 1, close, 1, 1, 1)
        for ticker, closes in closes_by_ticker.items()
        for n, close in closes.items()
    ]
    return make_df(spark, STAGED_PRICES.schema, rows)


def test_detects_missing_rounds_and_rescheduled_races(spark, tmp_path):
    dates = ["2026-03-01", "2026-03-08", "2026-03-15", "2026-03-22", "2026-12-01"]
    payloads = [
        make_calendar_payload(
            race(1, dates[0]),
            race(2, "2026-03-10"),
            fetched_at=utc_timestamp("2026-01-01"),
        ),
        make_calendar_payload(
            *[race(round_no, race_date) for round_no, race_date in enumerate(dates, 1)]
        ),
        make_results_payload(1, dates[0], "GP", [("r1", "red", "1")]),
        make_results_payload(2, dates[1], "GP", []),
        *[
            make_results_payload(3, dates[2], "GP", [], http_status=status)
            for status in (500, None)
        ],
    ]
    data_dir = write_source_tables(tmp_path, api_payloads=payloads)
    missing = queries.missing_rounds(spark, data_dir).drop("series", "season")
    assert_rows(missing, [(2, 1, "empty"), (3, 2, "failed"), (4, 0, "never_asked")])
    rescheduled = queries.rescheduled_races(spark, data_dir).drop("series", "season")
    assert_rows(rescheduled, [(2, march_date(10), march_date(8), -2)])


def test_coverage_counts_only_bars_inside_event_window(spark, tmp_path):
    coverage = queries.price_coverage(
        spark, write_source_tables(tmp_path, **make_example_tables())
    )
    expected = [("red", march_date(8), 4, 3, 3, 8), ("blue", march_date(8), 4, 3, 3, 7)]
    assert_rows(coverage, [*expected, ("red", march_date(18), 4, 3, 1, 5)])


def test_rejection_reason_is_first_failed_validation(spark):
    overrides = [
        {},
        {"volume": 0},
        {"low": math.nan, "volume": -1},
        {"low": 0},
        {"high": 4},
    ]
    overrides += [{"volume": None}, {"exchange": "x"}]
    valid_bar = make_price_bar("T", "2026-03-02", 5, exchange="X")
    rows = [
        valid_bar | override | {"bar_id": n} for n, override in enumerate(overrides)
    ]
    exchanges = make_source_df(spark, "exchanges", [{"exchange": "X"}])
    rejected = feed.validate_deliveries(
        make_source_df(spark, "price_bars", rows), exchanges
    ).rejected
    reasons = [
        "missing_price",
        "non_positive",
        "bad_range",
        "bad_volume",
        "unknown_exchange",
    ]
    assert_rows(rejected.select("bar_id", "reason"), list(enumerate(reasons, 2)))


def test_spike_requires_fourfold_change_from_both_neighbours(spark):
    bars = make_bars_df(
        spark, A={2: 1, 3: 4, 4: 0, 5: 1, 6: 3.9, 9: 1}, B={2: 8, 3: 2, 4: 8, 5: 80}
    )
    assert_rows(
        feed.detect_price_spikes(bars).select("ticker", "close"), [("A", 4), ("B", 2)]
    )


def test_close_reverted_to_original_value_is_not_restated(spark):
    closes = {"back": [1, 2, 1], "lost": [1, math.nan]}
    rows = [
        make_price_bar(ticker, "2026-03-02", close)
        for ticker in closes
        for close in closes[ticker]
    ]
    actual = feed.find_restated_bars(
        make_source_df(spark, "price_bars", rows), None
    ).drop("restated_at")
    assert_rows(actual, [("lost", march_date(2), 2, 1, None)])


def test_gaps_count_only_exchange_trading_days(spark):
    bars = make_bars_df(
        spark, A=dict.fromkeys([2, 3, 5, 6, 9, 10], 1), B={2: 1, 3: None, 6: 1, 9: 1}
    )
    assert_rows(feed.find_gap_runs(bars), [("B", "X", march_date(3), march_date(5), 2)])


def test_utc_dates_shift_monday_bar_to_race_day(spark):
    request_rows = [(ticker, "red", march_date(8)) for ticker in "AB"]
    schema = "ticker string, constructor string, race_date date"
    requests = with_event_window(make_df(spark, schema, request_rows))
    local_bars = make_bars_df(spark, A={6: 1, 9: 2, 10: 3}, B={6: 1, 10: 2})
    utc_bars = make_bars_df(spark, A={5: 1, 8: 2, 9: 3}, B={5: 1, 9: 2})
    assert_rows(
        feed.find_shifted_closes(requests, local_bars, utc_bars),
        [(*request_rows[0], 1, 2, 1, 3)],
    )


def test_reports_each_history_exclusion_reason(spark):
    closes = {"a": {8: 1, 9: 1}, "b": {6: 1}, "c": {6: 0, 9: None}, "d": {6: 0, 9: 1}}
    prices = make_prices_df(spark, ok={6: 1, 9: 0}, **closes).union(
        make_prices_df(spark, "idle", e={6: 1})
    )
    results = make_df(
        spark, "constructor string, race_date date", [("red", march_date(8))]
    )
    reasons = ["no_before", "no_after", "null_close", "zero_before", "no_result"]
    actual = stored.find_excluded_histories(results, prices).select("ticker", "reason")
    assert_rows(actual, list(zip("abcde", reasons)))


def test_reconciliation_treats_null_closes_as_equal(spark):
    column_mapping = {"ticker_open": "open", "ticker_close": "close"}
    feed_prices = make_prices_df(
        spark, A={4: None, 5: 2, 9: 1, 10: 1}
    ).withColumnsRenamed(column_mapping)
    actual = stored.reconcile_stored_prices(
        make_prices_df(spark, A={4: None, 5: 1, 6: 1}), feed_prices
    )
    assert_rows(actual, [("red", march_date(8), 1, 1, 1, 2)])


def test_reports_sponsor_list_issues_per_line(spark):
    sponsor_rows = [
        make_sponsor_row("Red", "A", line_no=1, exchange="X"),
        make_sponsor_row("Red", "A", line_no=2, exchange="X", currency="EUR"),
        make_sponsor_row("red", "a", line_no=3, exchange="X", currency=None),
        make_sponsor_row("Red", None, line_no=4),
    ]
    issues = sponsor_list.find_line_issues(
        make_source_df(spark, "sponsors", sponsor_rows),
        make_source_df(spark, "teams", [{"constructor": "red", "display_name": "Red"}]),
        make_source_df(spark, "exchanges", [{"exchange": "X"}]),
        make_source_df(spark, "price_bars", [make_price_bar("A", "2026-03-02", 1)]),
    )
    expected = {
        1: ["currency_conflict"],
        2: ["currency_conflict", "repeated_pair"],
        3: ["unknown_team", "no_currency", "no_bars"],
        4: ["unknown_exchange", "no_symbol"],
    }
    assert_rows(
        issues,
        [(line_no, issue) for line_no in expected for issue in expected[line_no]],
    )


def test_ticker_is_inactive_after_more_than_thirty_days(spark):
    sponsors = make_source_df(
        spark, "sponsors", [make_sponsor_row("Red", symbol) for symbol in "ABBC"]
    )
    bars = make_bars_df(spark, A={2: 1}, B={1: 1, 20: 0}, C={20: None})
    actual = sponsor_list.find_inactive_tickers(sponsors, bars, date(2026, 4, 1))
    assert_rows(
        actual, [("B", march_date(1), "stopped", 1), ("C", None, "never_traded", 1)]
    )
