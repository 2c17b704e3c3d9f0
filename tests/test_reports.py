"""Test the dashboard and summary reports on a mart small enough to verify by hand."""

import math
from datetime import timedelta

import pytest

from eventimpact.models.keys import SEASON_KEY
from eventimpact.models.tables import MART, STAGED_PRICES, STAGED_RESULTS
from eventimpact.reports import dashboard, moves, summaries
from eventimpact.reports.queries import team_race_page
from eventimpact.store import Store
from tests.builders import (
    day,
    make_df,
    write_source_tables,
    make_stored_price,
    make_stored_result,
)
from tests.support import assert_rows

FIRST = day("2025-06-08")
SECOND = day("2025-06-15")
THIRD = day("2025-07-06")
RACES = {1: ("Twin GP", FIRST), 2: ("Solo GP", SECOND), 3: ("Twin GP", THIRD)}
# Round, team, finishing position, and percentage price change by sponsor ticker.
ENTRIES = [
    (1, "red", 1, {"A": 10, "B": -10, "N": None}),
    (1, "blue", 4, {"A": 20, "C": 0}),
    (2, "red", 12, {"A": 30}),
    (2, "blue", 2, {"C": 5, "A": 5}),
    (3, "red", None, {"A": 10}),
    (3, "blue", 1, {"C": 20}),
    (3, "green", 3, {"N": None}),
]
MOVES_SCHEMA = "ticker string, race_date date, best_position int, move_pct double"


@pytest.fixture(scope="module")
def mart(spark):
    rows = [
        (
            "cup",
            2025,
            n,
            *RACES[n],
            team,
            ticker,
            position,
            100,
            100 + (change or 0),
            change,
        )
        for n, team, position, changes in ENTRIES
        for ticker, change in changes.items()
    ]
    return make_df(spark, MART.schema, rows)


def test_rank_teams_breaks_ties_by_team_and_ranks_nulls_last(mart):
    ranking_df = dashboard.rank_teams(mart, SEASON_KEY).drop(*SEASON_KEY)
    assert_rows(
        ranking_df, [("blue", 5, 10, 1), ("red", 4, 10, 2), ("green", 0, None, 3)]
    )


def test_rounds_with_same_race_name_share_leaderboard(mart):
    leaderboard_df = dashboard.rank_sponsors(mart).filter(
        "constructor = 'red' AND race_name = 'Twin GP'"
    )
    expected = [
        (1, 1, "A", "green"),
        (2, 3, "A", "green"),
        (3, 1, "B", "red"),
        (4, 1, "N", "red"),
    ]
    assert_rows(
        leaderboard_df.select("place", "round", "ticker", "direction"), expected
    )


def test_race_options_keep_first_round_per_race_name(mart):
    races_df = (
        dashboard.get_race_options(mart)
        .filter("constructor != 'blue'")
        .drop(*SEASON_KEY)
    )
    expected = [("red", "Twin GP", 1, FIRST, 1), ("red", "Solo GP", 2, SECOND, 2)]
    assert_rows(races_df, [*expected, ("green", "Twin GP", 3, THIRD, 1)])


def test_tiles_use_min_currency_code_and_fall_back_to_team_id(spark, mart):
    currencies = [("A", "USD"), ("A", "EUR"), ("C", None)]
    prices_df = make_df(spark, "ticker string, currency string", currencies)
    teams_df = make_df(
        spark, "constructor string, display_name string", [("red", "Red")]
    )
    tiles_df = dashboard.build_metric_tiles(
        mart.filter("round = 2"), prices_df, teams_df
    )
    assert_rows(
        tiles_df.select(
            "display_name", "after_label", "change_label", "team_avg_variation"
        ),
        [
            ("Red", "EUR 130.00", "30.00%", 30),
            ("blue", "EUR 105.00", "5.00%", 5),
            ("blue", None, "5.00%", 5),
        ],
    )


def test_chart_bars_use_trading_day_offsets_and_deduplicate_by_highest_close(spark):
    closes = [(-5, 1), (-2, 2), (-2, 3), (-2, None), (0, 4), (3, 5)]
    rows = [
        ("A", "red", FIRST, FIRST + timedelta(n), "USD", 1, c, 1, 1, 1)
        for n, c in closes
    ]
    bars_df = dashboard.build_chart_bars(make_df(spark, STAGED_PRICES.schema, rows))
    assert_rows(
        bars_df.select("day_offset", "ticker_close"), [(-2, 1), (-1, 3), (0, 4), (1, 5)]
    )


def test_subsequent_page_queries_do_not_write_to_store(spark, tmp_path, store_dir):
    post_race_closes = {("red", "A"): 5, ("red", "B"): 6, ("blue", "A"): 3}
    prices = [
        make_stored_price(
            ticker, team, "2025-06-08", price_date, close, currency=team.upper()
        )
        for (team, ticker), post_race_close in post_race_closes.items()
        for price_date, close in (("2025-06-06", 4), ("2025-06-09", post_race_close))
    ]
    results = [make_stored_result("red", "1"), make_stored_result("blue", "2")]
    data_dir = write_source_tables(
        tmp_path / "feeds", raw_race_results=results, raw_ticker_data=prices
    )

    def query_page(race_name, team=None):
        df = team_race_page(spark, data_dir, 2025, race_name, team, store_dir=store_dir)
        return df.select("ticker", "place", "currency", "ticker_close")

    assert_rows(query_page("Old GP"), [("A", 1, "BLUE", 4), ("A", 1, "BLUE", 3)])
    page_df = query_page("Old GP", "red").filter("ticker_close > 4")
    assert_rows(page_df, [("B", 1, "RED", 6), ("A", 2, "BLUE", 5)])
    assert query_page("old gp").isEmpty() and Store(spark, store_dir).version == 1


def test_summarizes_price_changes_by_finish(mart):
    assert_rows(
        summaries.summarize_by_finish(mart).drop("season"),
        [
            ("win", 3, 20 / 3, 10, math.sqrt(700 / 3), 2 / 3),
            ("podium", 2, 5, 5, 0, 1),
            ("top_ten", 2, 10, 10, math.sqrt(200), 0.5),
            ("other", 1, 30, 30, None, 1),
            ("unplaced", 1, 10, 10, None, 1),
        ],
    )


def test_rollup_averages_mart_rows_at_every_grain(mart):
    team_rows = [("red", 5, 3, 4, 10, -10, 30), ("blue", 5, 2, 5, 10, 0, 20)]
    team_rows.append(("green", 1, 1, 0, None, None, None))
    totals = [
        (grain, None, 11, 4, 9, 10, -10, 30) for grain in ("series", "season", "all")
    ]
    assert_rows(
        summaries.build_rollup(mart).drop(*SEASON_KEY),
        [*[("team", *row) for row in team_rows], *totals],
    )


def test_form_trend_handles_zero_change_and_null_position(mart):
    trend_df = (
        summaries.compute_form_trend(mart)
        .filter("constructor = 'red'")
        .drop("series", "constructor")
    )
    expected = [(FIRST, 1, 0, None, 0, 0), (SECOND, 12, 30, -11, 15, 1)]
    assert_rows(trend_df, [*expected, (THIRD, None, 10, None, 40 / 3, 2)])


def test_only_best_placed_driver_counts_as_team_leader(spark, mart):
    positions = [
        (1, "ann", 1),
        (1, "bo", 5),
        (2, "bo", 12),
        (2, "bo", 13),
        (3, "ann", None),
    ]
    rows = [
        ("cup", 2025, n, *RACES[n], driver, "red", pos) for n, driver, pos in positions
    ]
    actual_df = summaries.summarize_by_driver(
        make_df(spark, STAGED_RESULTS.schema, rows), mart
    )
    assert_rows(
        actual_df.drop(*SEASON_KEY), [("ann", 2, 1, 10 / 3, 0), ("bo", 2, 1, 10, 30)]
    )


def test_half_or_double_average_position_counts_as_surprise(spark):
    # The average position is 8 before the fourth race, 7 before the fifth and 8.4 before the sixth.
    positions = enumerate([8, 8, 8, 4, 14, 5])
    rows = [
        ("cup", 2025, "red", FIRST + timedelta(7 * n), pos, n) for n, pos in positions
    ]
    base_schema = (
        "series string, season int, constructor string, race_date date, position int"
    )
    df = make_df(spark, f"{base_schema}, price_change_pct double", rows)
    actual_df = summaries.summarize_by_surprise(df, df).select(
        "surprise", "n_rows", "avg_variation"
    )
    assert_rows(actual_df, [("better", 1, 3), ("worse", 1, 4), ("expected", 1, 5)])


def test_multi_team_sponsor_has_one_median_move_per_race(mart):
    moves_df = moves.compute_race_moves(mart).filter("ticker = 'A'")
    assert_rows(
        moves_df.drop("ticker"),
        [(FIRST, 2, 1, 15), (SECOND, 2, 2, 17.5), (THIRD, 1, None, 10)],
    )
    assert_rows(
        moves.build_scorecard(moves_df),
        [("A", 2025, 3, 1, 42.5 / 3, 15, 1, 1.15 * 1.175 * 1.1)],
    )


def test_top_moves_break_ties_by_ticker_and_exclude_zero_change(spark):
    changes = {"B": 5, "A": 5, "C": -1, "D": -7}
    rows = [
        *[(ticker, FIRST, 1, move) for ticker, move in changes.items()],
        ("E", THIRD, 1, 0),
    ]
    top_moves_df = moves.get_top_moves(make_df(spark, MOVES_SCHEMA, rows), count=1)
    assert_rows(top_moves_df.select("side", "ticker"), [("gain", "A"), ("loss", "D")])


def test_outlier_detection_requires_eight_moves_and_nonzero_mad(spark):
    moves_by_ticker = {
        "A": [-1, -1, -1, 0, 0, 1, 5, 6],
        "few": [-1, -1, 0, 0, 1, 1, 90],
    }
    moves_by_ticker["flat"] = [0] * 7 + [9]
    rows = [
        (t, FIRST + timedelta(n), 1, m)
        for t, values in moves_by_ticker.items()
        for n, m in enumerate(values)
    ]
    outliers_df = moves.detect_outliers(make_df(spark, MOVES_SCHEMA, rows)).drop(
        "race_date"
    )
    assert_rows(outliers_df, [("A", 6, 0, 1, 6 * 0.6745)])
