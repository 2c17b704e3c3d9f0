"""Test event studies and association measures on synthetic series with known results."""

import math
from datetime import date, timedelta

from eventimpact.inference import association
from eventimpact.models.requests import build_fetch_ranges, with_event_window
from eventimpact.models.tables import STAGED_PRICES, STAGED_RESULTS
from eventimpact.sponsors import edits
from eventimpact.studies import backtest, market, portfolios, reactions
from tests.builders import make_df, make_source_df, make_sponsor_row
from tests.support import assert_rows

EVENTS_SCHEMA = "ticker string, race_date date"
RETURNS_SCHEMA = "ticker string, ticker_date date, return_pct double"
FINISHES_SCHEMA = (
    "series string, season int, best_position int, price_change_pct double"
)


def at(days):
    """Return the date at the given day offset from Sunday, 2026-06-07."""
    return date(2026, 6, 7) + timedelta(days)


def make_price_row(
    team, race_day, offset, close, open_price=100, high=1, low=1, volume=1
):
    dates = at(race_day), at(race_day + offset)
    return ("A", team, *dates, "USD", open_price, close, high, low, volume)


def make_results_df(spark, finishes):
    rows = [
        ("cup", 2026, 1, "GP", at(day), "d", team, position)
        for team, day, position in finishes
    ]
    return make_df(spark, STAGED_RESULTS.schema, rows)


def test_market_model_fits_on_estimation_window_and_sums_post_race_abnormal_returns(
    spark,
):
    # Returns are 1 + 2 * market return, plus 3 on Monday and 50 on days that must be excluded.
    abnormal_returns = {
        1: 3,
        2: 0,
        -6: 50,
        0: 50,
        8: 50,
        -127: 50,
        **dict.fromkeys(range(-36, -6), 0),
    }
    rows = [
        ("A", at(n), 1 + 2 * (n % 3) + abnormal, n % 3)
        for n, abnormal in abnormal_returns.items()
    ]
    short_history_rows = [("B", *row[1:]) for row in rows[:-1]]
    returns_df = make_df(
        spark, f"{RETURNS_SCHEMA}, market_pct double", rows + short_history_rows
    )
    events_df = with_event_window(
        make_df(spark, EVENTS_SCHEMA, [("A", at(0)), ("B", at(0))])
    )
    assert_rows(
        market.fit_market_model(events_df, returns_df), [("A", at(0), 30, 1, 2, 2, 3)]
    )


def test_return_starting_on_race_day_spans_race(spark):
    periods = [(-2, 1, 4), (1, 2, 0), (2, 3, 2), (3, 4, 6)]
    rows = [("A", at(end), return_pct, at(start)) for start, end, return_pct in periods]
    returns_df = make_df(spark, f"{RETURNS_SCHEMA}, previous_date date", rows)
    actual_df = market.compare_race_day_returns(
        make_df(spark, EVENTS_SCHEMA, [("A", at(0)), ("A", at(3))]), returns_df
    )
    assert_rows(actual_df, [("A", 2, 2, 5, 1, 4 / math.sqrt(2))])


def test_team_index_weights_traded_tickers_equally(spark):
    sponsors_df = make_source_df(
        spark, "sponsors", [make_sponsor_row("Red", symbol) for symbol in "AAB"]
    )
    teams_df = make_source_df(
        spark, "teams", [{"constructor": "red", "display_name": "Red"}]
    )
    returns_df = make_df(
        spark, RETURNS_SCHEMA, [("A", at(1), 30), ("B", at(1), -10), ("B", at(2), -50)]
    )
    actual_df = portfolios.build_team_index(teams_df, sponsors_df, returns_df)
    assert_rows(actual_df, [("red", at(1), 2, 10, 110), ("red", at(2), 1, -50, 55)])


def test_return_correlations_require_thirty_common_days_and_can_span_years(spark):
    sponsors_df = make_source_df(
        spark, "sponsors", [make_sponsor_row("Red", symbol) for symbol in "ABCD"]
    )
    slopes = {"A": 1, "B": -2, "C": 0, "D": 1}
    rows = [
        (ticker, at(190 + n), slopes[ticker] * n)
        for ticker in slopes
        for n in range(30)
    ]
    actual_df = portfolios.compute_return_correlations(
        sponsors_df, make_df(spark, RETURNS_SCHEMA, rows[:-1])
    )
    assert_rows(
        actual_df,
        [("A", "B", 1, 30, -1), ("A", "C", 1, 30, None), ("B", "C", 1, 30, None)],
    )


def test_price_paths_use_last_pre_race_close_as_baseline(spark):
    rows = [
        make_price_row("red", 0, *point)
        for point in [(-3, 90), (-2, 100), (1, 110), (2, 0)]
    ]
    rows += [
        make_price_row("blue", 0, -2, 10),
        make_price_row("blue", 0, 1, 7),
        make_price_row("green", 0, -2, 1),
    ]
    results_df = make_results_df(
        spark, [(team, 0, 2) for team in ("red", "blue", "green")]
    )
    points_df = reactions.compute_path_points(
        results_df, make_df(spark, STAGED_PRICES.schema, rows)
    )
    expected = [(-2, 1, -10, 0), (-1, 2, 0, 0), (1, 2, -10, 0.5)]
    assert_rows(
        reactions.compute_mean_paths(points_df),
        [("podium", *point) for point in expected],
    )


def test_activity_change_excludes_race_day_and_invalid_price_ranges(spark):
    bars = [
        (-2, 11, 10, 10),
        (-1, 9, 10, 30),
        (0, 99, 1, 999),
        (1, 12, 10, 50),
        (2, 5, 0, None),
    ]
    rows = [make_price_row("red", 0, offset, 1, 1, *rest) for offset, *rest in bars]
    prices_df = make_df(spark, STAGED_PRICES.schema, rows)
    assert_rows(
        reactions.compute_activity_change(prices_df),
        [("A", "red", at(0), 20, 50, 2.5, 10, 20)],
    )


def test_event_window_includes_next_sunday_and_excludes_previous_sunday(spark):
    rows = [
        make_price_row("red", 0, 1, 1),
        make_price_row("red", 7, 1, 1),
        make_price_row("blue", 7, 1, 1),
    ]
    actual_df = reactions.find_overlapping_races(
        make_df(spark, STAGED_PRICES.schema, rows)
    )
    assert_rows(actual_df, [("A", at(0), 1, 1, 2, 7), ("A", at(7), 2, 0, 0, 7)])


def test_adjacent_windows_merge_into_one_fetch_range(spark):
    requests_df = with_event_window(
        make_df(spark, EVENTS_SCHEMA, [("A", at(n)) for n in (0, 0, 14, 35)])
    )
    assert_rows(
        build_fetch_ranges(requests_df),
        [("A", at(-6), at(22), 3), ("A", at(29), at(43), 1)],
    )


def test_measures_only_known_sponsorship_start_and_end_dates(spark):
    periods = [
        ("Red", "A", edits.DEFAULT_VALID_FROM, at(3)),
        ("Red", "A", at(70), None),
    ]
    changes_df = edits.build_change_windows(
        make_df(spark, edits.SPONSORSHIP_PERIODS.schema, periods)
    )
    closes = [("A", at(n), close) for n, close in [(2, 10), (3, 99), (4, 8), (71, 5)]]
    bars_df = make_df(spark, "ticker string, ticker_date date, close double", closes)
    assert_rows(
        edits.compute_moves_at_changes(changes_df, bars_df),
        [("Red", "A", "end", at(3), 10, 8, -20)],
    )


def test_trades_exit_at_last_positive_close_within_five_days(spark):
    post_race_closes = {
        ("red", 0): [1, 1, 1, 96, 0, 500],
        ("blue", 0): [102],
        ("red", 14): [110],
        ("blue", 14): [99],
        ("red", 28): [150],
        ("blue", 28): [None],
    }
    rows = [
        make_price_row(*key, n, close)
        for key in post_race_closes
        for n, close in enumerate([7, 7, *post_race_closes[key]], -1)
    ]
    results_df = make_results_df(
        spark,
        [(team, day, 3 if team == "red" else 4) for team, day in post_race_closes],
    )
    actual_df = backtest.compute_podium_spreads(
        results_df, make_df(spark, STAGED_PRICES.schema, rows)
    )
    assert_rows(
        actual_df, [("cup", at(0), 1, 1, -6, -6, 6), ("cup", at(14), 1, 1, 11, 5, 0)]
    )


def test_finish_correlation_ranks_ties_equally_and_requires_three_rows(spark):
    points_by_season = {1: [(1, 9), (1, 5), (4, 1), (None, 3)], 2: [(1, 1), (2, 2)]}
    rows = [
        ("cup", season, *point)
        for season in points_by_season
        for point in points_by_season[season]
    ]
    actual_df = association.compute_finish_correlation(
        make_df(spark, FINISHES_SCHEMA, rows)
    )
    assert_rows(
        actual_df, [("cup", 1, 3, *[-math.sqrt(3) / 2] * 2), ("cup", 2, 2, None, None)]
    )


def test_regression_recovers_known_coefficients_despite_price_outlier(spark):
    rows = [
        ("cup", 1, n, 2 - math.log(n) + 3 * (n == 1) + noise)
        for n in (1, 2, 8)
        for noise in (-1, 1)
    ]
    actual_df = association.fit_finish_regression(
        make_df(spark, FINISHES_SCHEMA, [*rows, ("cup", 1, 2, 50.1)])
    )
    expected = [("intercept", 6, 2), ("log_position", 6, -1), ("won", 6, 3)]
    assert_rows(actual_df.select("term", "n_rows", "coefficient"), expected)
