"""Tests comparing fitted models and estimates with brute-force reference implementations."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest

from eventimpact.inference import queries, resampling
from eventimpact.inference.classifier import backtest_direction
from eventimpact.inference.clusters import cluster_paths
from eventimpact.inference.effects import fit_team_and_date_effects
from eventimpact.inference.screening import screen_podium_moves
from eventimpact.inference.sketches import MONTH_SKETCHES
from eventimpact.models.tables import MART
from eventimpact.settings import ROWS_PER_TASK_KEY
from eventimpact.store import Store
from tests.builders import make_df
from tests.support import (
    assert_rows,
    to_sorted_rows,
    session_settings,
    run_reference_sql,
)

RESULTS = "series string, season int, round int, constructor string, position int"
RACES = "series string, constructor string, race_date date, best_position int, race_avg double"
POINTS_SCHEMA = "ticker string, path_1 double, path_2 double, path_3 double"


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(params=["hostile_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def week(week_no):
    return date(2025, 3, 2) + timedelta(weeks=week_no)


def make_mart_df(spark, rows):
    """Build a mart DataFrame from (team, week, position, price change) tuples."""
    mart_rows = [
        (
            "cup",
            2025,
            week_no,
            "GP",
            week(week_no),
            team,
            f"T{n}",
            position,
            1.0,
            1.0,
            change,
        )
        for n, (team, week_no, position, change) in enumerate(rows)
    ]
    return spark.createDataFrame(mart_rows, MART.schema)


def assert_strengths_match_reference(actual, results: pd.DataFrame):
    """Assert that strengths match the Bradley-Terry fixed-point iteration over all matchups."""
    race_key = ["series", "season", "round"]
    n_checked = 0
    best_positions = (
        results.dropna()
        .groupby([*race_key, "constructor"], as_index=False)["position"]
        .min()
    )
    actual = {row[:3]: row[3:] for row in actual.collect()}
    for season_key, entries in best_positions.groupby(["series", "season"]):
        pairs = entries.merge(entries, on=race_key)
        pairs = pairs.eval("met = position_x != position_y").eval(
            "won = position_x < position_y"
        )
        matchup_counts = pairs.pivot_table(
            "met", "constructor_x", "constructor_y", "sum", 0
        ).to_numpy()
        wins = pairs.groupby("constructor_x")["won"].sum()
        strength = np.ones(len(wins))
        smoothed_wins = wins.to_numpy() + 1
        for _ in range(20_000):
            pairwise_term = (matchup_counts / np.add.outer(strength, strength)).sum(
                axis=1
            )
            strength = smoothed_wins / (2 / (strength + 1) + pairwise_term)
        for team, *expected in zip(
            wins.index, wins, matchup_counts.sum(axis=1), strength
        ):
            assert actual[(*season_key, team)] == pytest.approx(expected, rel=5e-4)
            n_checked += 1
    assert n_checked == len(actual)


def test_outlier_race_date_adds_only_one_coefficient(spark):
    rows = [("cup", "a", week(0), 1, 12.0), ("cup", "b", date(9999, 12, 31), 1, -24.0)]
    effects = fit_team_and_date_effects(spark.createDataFrame(rows, RACES))
    assert len(effects._jdf.queryExecution().analyzed().toString()) < 20_000
    expected = {"a": 1, "2025-03-02": 1, "b": -2, "9999-12-31": -2}
    assert {row.label: row.effect for row in effects.collect()} == pytest.approx(
        expected
    )


def test_bootstrap_intervals_approximate_exact_quantiles(spark):
    rng = random.Random(4)
    changes_by_team = {
        f"team{t}": [
            [rng.gauss(0, 3) for _ in range(rng.randint(1, 4))] for _ in range(5)
        ]
        for t in range(12)
    }
    rows = [
        (team, n, 1, change)
        for team in changes_by_team
        for n in range(5)
        for change in changes_by_team[team][n]
    ]
    mart = make_mart_df(
        spark, [*rows, *[("few", n, 1, 1.0 if n else None) for n in range(5)]]
    )
    actual = resampling.bootstrap_season_intervals(mart)
    assert {row.constructor for row in actual.collect()} == set(changes_by_team)
    for row in actual.collect():
        means = [
            np.mean(sum(resample, []))
            for resample in product(changes_by_team[row.constructor], repeat=5)
        ]
        q1, q5, q95, q99 = np.quantile(
            means, [0.01, 0.05, 0.95, 0.99], method="inverted_cdf"
        )
        assert (
            q1 - 1e-9 <= row.ci_low <= q5 + 1e-9
            and q95 - 1e-9 <= row.ci_high <= q99 + 1e-9
        )
        assert row.avg_variation == pytest.approx(
            np.mean(sum(changes_by_team[row.constructor], []))
        )
    assert to_sorted_rows(
        resampling.bootstrap_season_intervals(mart.repartition(5))
    ) == to_sorted_rows(actual)


@pytest.mark.parametrize("block_rows", [1000, 2])
def test_permutation_p_values_approximate_exact_values(spark, monkeypatch, block_rows):
    monkeypatch.setattr(resampling, "BLOCK_UNITS", block_rows)
    rng, rows, expected = random.Random(5), [], {}
    for series in "abcdef":
        races = [
            [(p, float(rng.randrange(5))) for p in rng.sample(range(9), 6)]
            for _ in range(3)
        ]
        rows += [
            (series, f"t{p}", week(n), p, v) for n in range(3) for p, v in races[n]
        ]
        podium_values = [[v for p, v in entries if 1 <= p <= 3] for entries in races]
        subsets = [
            combinations([v for _, v in entries], len(podium))
            for entries, podium in zip(races, podium_values)
        ]
        permuted_sums = [sum(map(sum, assignment)) for assignment in product(*subsets)]
        expected[series] = np.mean(
            np.array(permuted_sums) >= sum(map(sum, podium_values))
        )
    rows += [
        ("a", "unplaced", week(0), None, 99.0),
        ("only podiums", "t", week(0), 1, 1.0),
    ]
    rows += [("apart", "t", week(0), 1, 0.1), ("apart", "t", week(1), 9, 0.3)]
    races = spark.createDataFrame(rows, RACES)
    actual = resampling.run_podium_permutation_test(races)
    with session_settings(spark, {ROWS_PER_TASK_KEY: "3"}):
        repartitioned_result = resampling.run_podium_permutation_test(
            races.repartition(3)
        )
    p_values = {row.series: row.p_value for row in actual.collect()}
    assert p_values == pytest.approx({**expected, "apart": 1.0}, abs=0.04)
    assert actual.where("series = 'apart'").first()[1:4] == pytest.approx((1, 1, -0.2))
    assert to_sorted_rows(repartitioned_result) == to_sorted_rows(actual)


def test_screening_computes_mann_whitney_p_values_and_fdr(spark, as_on_a_cluster):
    groups = {
        "apart": ([6, 7, 8, 9, 10], [1, 2, 3, 4, 5]),
        "below": ([1, 2, 3, 4, 5], [6, 7, 8, 9, 10]),
        "tied": ([1, 1, 1, 1, 0], [0, 0, 0, 0, 1]),
        "flat": ([2] * 5, [2] * 6),
        "few": ([9] * 4, [1] * 9),
    }
    rows = [("few", None, 1)]
    for ticker, (podium, non_podium) in groups.items():
        rows += [(ticker, 3, move) for move in podium] + [
            (ticker, 4, move) for move in non_podium
        ]
    moves = make_df(spark, "ticker string, best_position int, move_pct double", rows)
    # U has mean 12.5 and variance 25 * 11 / 12; the tie correction for two groups of five subtracts 240 / 90 from 11.
    p_separated = math.erfc(12.5 / math.sqrt(2 * 25 * 11 / 12))
    p_tied = math.erfc(7.5 / math.sqrt(2 * 25 * (11 - 240 / 90) / 12))
    assert_rows(
        screen_podium_moves(moves),
        [
            ("apart", 5, 5, 1, p_separated, p_separated * 4 / 2),
            ("below", 5, 5, 0, p_separated, p_separated * 4 / 2),
            ("tied", 5, 5, 0.8, p_tied, p_tied * 4 / 3),
            ("flat", 5, 6, 0.5, 1, 1),
        ],
    )


def test_stored_sketches_approximate_distinct_counts(spark, data_dir, store_dir):
    keys_by_period = defaultdict(list)
    for bar in run_reference_sql("stg_ticker_data", data_dir).to_pylist():
        for period in ("all", f"{bar['race_date']:%Y}", f"{bar['race_date']:%Y-%m}"):
            keys_by_period[period].append((bar["ticker"], bar["ticker_date"]))
    actual = queries.approx_distinct_coverage(
        spark, data_dir, store_dir=store_dir
    ).collect()
    assert {row.period: row.n_rows for row in actual} == {
        p: len(keys_by_period[p]) for p in keys_by_period
    }
    for row in actual:
        exact_counts = len(dict(keys_by_period[row.period])), len(
            set(keys_by_period[row.period])
        )
        assert (row.n_tickers, row.n_bars) == pytest.approx(
            exact_counts, rel=0.03, abs=1
        )
    sketches = Store(spark, store_dir).read(MONTH_SKETCHES).collect()
    assert len(sketches) == sum("-" in period for period in keys_by_period)


def test_classifier_abstains_on_single_class_training_data(spark, store_dir):
    training_rows = [("a", 0, 1, 2.0), ("a", 1, 5, 1.0), ("a", 1, 0, -1.0)]
    mart = make_mart_df(spark, [*training_rows, ("a", 40, 2, -1.0)])
    actual = backtest_direction(Store(spark, store_dir), mart)
    assert to_sorted_rows(actual.select("went_up", "p_up")) == [(False, 0.5)]


@pytest.mark.parametrize(
    "earlier, expected",
    [
        ([(2, 1.0)] * 3 + [(2, -1.0)], 0.75),
        ([(1, 1.0), (2, 1.0), (8, 0.0), (9, -1.0)], 1.0),
    ],
    ids=["one finish only", "perfectly separable"],
)
def test_classifier_handles_degenerate_training_data(
    spark, store_dir, earlier, expected
):
    mart = make_mart_df(
        spark, [*[("a", 0, *example) for example in earlier], ("a", 40, 1, 1.0)]
    )
    (prediction,) = backtest_direction(Store(spark, store_dir), mart).collect()
    assert prediction.p_up == pytest.approx(expected, abs=1e-4) and prediction.p_up < 1


def test_clustering_uses_all_clusters_when_most_points_are_identical(spark, store_dir):
    rows = [(f"same{n}", 0.1, 0.1, 0.1) for n in range(40)]
    rows += [(f"other{n}", 5.0, 5.0, 5.0 + n) for n in range(3)]
    actual = cluster_paths(
        Store(spark, store_dir), spark.createDataFrame(rows, POINTS_SCHEMA)
    )
    assert sorted(n for _, n in actual.groupBy("cluster").count().collect()) == [
        1,
        1,
        1,
        40,
    ]


def test_clustering_handles_fewer_distinct_points_than_clusters(spark, store_dir):
    rows = [(f"t{n}", 0.1, 1 / 3, float(n % 2)) for n in range(9)]
    actual = cluster_paths(
        Store(spark, store_dir), spark.createDataFrame(rows, POINTS_SCHEMA)
    )
    assert sorted(n for _, n in actual.groupBy("cluster").count().collect()) == [4, 5]
