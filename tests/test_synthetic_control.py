from datetime import date, timedelta

import numpy as np
import pytest

from eventimpact.studies import synthetic
from eventimpact.studies.queries import synthetic_control_effect
from tests.support import run_reference_sql

RACE_DATE = date(2026, 6, 7)
TRADING_DAYS = [
    day for n in range(-95, 12) if (day := RACE_DATE + timedelta(n)).weekday() < 5
]
MONDAY_AFTER_INDEX = TRADING_DAYS.index(RACE_DATE + timedelta(1))
INJECTED_EFFECT = 0.04


@pytest.fixture(scope="module")
def log_returns():
    """Simulate log returns for tickers in two sectors, one of which jumps right after the race."""
    rng = np.random.default_rng(0)
    sector_returns = rng.normal(0, 0.01, (2, len(TRADING_DAYS)))
    sector_returns[:, MONDAY_AFTER_INDEX] = 0.05, 0.0
    tickers = [f"donor{n}" for n in range(30)] + ["winner", "placebo", "newcomer"]
    noise = rng.normal(0, 0.002, (len(tickers), len(TRADING_DAYS)))
    returns_by_ticker = {
        ticker: sector_returns[n % 2] + noise[n] for n, ticker in enumerate(tickers)
    }
    returns_by_ticker["winner"][MONDAY_AFTER_INDEX] += INJECTED_EFFECT
    return returns_by_ticker


def collect_effects_by_ticker(spark, log_returns):
    bars = [
        (ticker, day, "X", float(close), 1)
        for ticker, returns in log_returns.items()
        for day, close in zip(TRADING_DAYS, 100 * np.exp(np.cumsum(returns)))
        if ticker != "newcomer" or day > RACE_DATE - timedelta(9)
    ]
    bars += [
        ("dead donor", day, "X", 5.0 + n, 1) for n, day in enumerate(TRADING_DAYS[:40])
    ]
    bars += [
        ("winner", RACE_DATE - timedelta(1), None, None, None),
        ("placebo", RACE_DATE, "X", 0.0, 1),
    ]
    sponsors = [("winner",), ("placebo",), ("newcomer",), ("no bars",)]
    effects_df = synthetic.compute_synthetic_control_effects(
        spark.createDataFrame(
            [(*row, RACE_DATE) for row in sponsors], "ticker string, race_date date"
        ),
        spark.createDataFrame([*sponsors, (None,)], "yfinance_ticker string"),
        spark.createDataFrame(
            bars,
            "ticker string, ticker_date date, exchange string, close double, volume bigint",
        ).selectExpr("*", "0 AS bar_id"),
    )
    return {row.ticker: row for row in effects_df.collect()}


def test_synthetic_control_separates_injected_effect_from_sector_move(
    spark, log_returns
):
    effects = collect_effects_by_ticker(spark, log_returns)
    assert set(effects) == {"winner", "placebo", "newcomer"}
    assert effects["winner"].n_donors == 30
    assert effects["winner"].actual_pct > 9
    assert effects["winner"].effect_pct == pytest.approx(100 * INJECTED_EFFECT, abs=0.8)
    assert effects["placebo"].effect_pct == pytest.approx(0, abs=0.8)
    assert effects["newcomer"].effect_pct is None


@pytest.mark.parametrize("factor", [0.7, 1.3])
def test_market_wide_shock_yields_no_effect(spark, log_returns, factor):
    shock = np.log(factor) * (np.arange(len(TRADING_DAYS)) == MONDAY_AFTER_INDEX)
    placebo = collect_effects_by_ticker(
        spark, {ticker: returns + shock for ticker, returns in log_returns.items()}
    )["placebo"]
    assert placebo.actual_pct == pytest.approx(100 * (factor - 1), abs=1)
    assert placebo.effect_pct == pytest.approx(0, abs=1)


def test_effect_is_robust_to_tenfold_donor_price_spike(spark, log_returns):
    spike = np.diff(
        np.log(10) * (np.arange(len(TRADING_DAYS)) == MONDAY_AFTER_INDEX), prepend=0
    )
    winner = collect_effects_by_ticker(
        spark, log_returns | {"donor0": log_returns["donor0"] + spike}
    )["winner"]
    assert winner.effect_pct == pytest.approx(100 * INJECTED_EFFECT, abs=1)


def test_dual_ridge_fit_matches_explicit_donor_weights(
    spark, log_returns, as_on_a_cluster
):
    donor_returns = np.array(
        [returns for ticker, returns in log_returns.items() if "donor" in ticker]
    ).T
    centred_returns = donor_returns - donor_returns.mean(axis=1, keepdims=True)
    train_indices = [
        n
        for n, day in enumerate(TRADING_DAYS)
        if 0 < (RACE_DATE - day).days <= synthetic.LOOKBACK_DAYS
    ]
    x = centred_returns[train_indices]
    y = (log_returns["winner"] - donor_returns.mean(axis=1))[train_indices]

    def fit_ridge(rows, penalty):
        scaled_penalty = penalty * (x**2).sum() / len(x)
        return np.linalg.solve(
            x[rows].T @ x[rows] + scaled_penalty * np.eye(30), x[rows].T @ y[rows]
        )

    def compute_leave_one_out_rmse(penalty):
        residuals = [
            y[n] - x[n] @ fit_ridge(np.arange(len(y)) != n, penalty)
            for n in range(len(y))
        ]
        return np.sqrt(np.mean(np.square(residuals)))

    best_penalty = min(synthetic.PENALTIES, key=compute_leave_one_out_rmse)
    weights = 1 / 30 + fit_ridge(slice(None), best_penalty)
    winner = collect_effects_by_ticker(spark, log_returns)["winner"]
    assert weights.sum() == pytest.approx(1)
    assert winner.synthetic_pct == pytest.approx(
        100 * np.expm1(donor_returns[MONDAY_AFTER_INDEX] @ weights)
    )
    assert winner.fit_error_pct == pytest.approx(
        100 * compute_leave_one_out_rmse(best_penalty)
    )


def test_estimates_effects_only_for_sponsors_of_winners(spark, hostile_dir):
    results_pdf = run_reference_sql("accepted_results", hostile_dir).to_pandas()
    wins_pdf = results_pdf.query("origin == 'feed' and position == 1")
    event_sponsors_pdf = run_reference_sql("event_sponsors", hostile_dir).to_pandas()
    winner_sponsors_pdf = event_sponsors_pdf.merge(
        wins_pdf, on=["constructor", "race_date"]
    )
    actual_keys = [
        row[:2] for row in synthetic_control_effect(spark, hostile_dir).collect()
    ]
    assert 0 < len(actual_keys) == len(set(actual_keys))
    assert set(actual_keys) <= set(
        zip(winner_sponsors_pdf.ticker, winner_sponsors_pdf.race_date)
    )


def test_synthetic_control_is_null_without_donors(spark, log_returns):
    (winner,) = collect_effects_by_ticker(
        spark, {"winner": log_returns["winner"]}
    ).values()
    assert (winner.n_donors, winner.synthetic_pct, winner.effect_pct) == (0, None, None)
