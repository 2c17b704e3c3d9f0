"""Synthetic controls: estimate a sponsor's counterfactual return had its team not won.

The control is a weighted combination of all non-sponsors that traded before and after the race
(the donors). The weights sum to 1 and are fitted to the sponsor's pre-race daily returns by ridge
regression, shrinking towards equal weights (Ben-Michael, Feller and Rothstein, 2021). The dual form
needs only the donors' mean and covariance by day. Both are sums over donors, so the full donor pool
is used without loading it into a single task. The weights are applied to the donors' unclipped
returns. One-day spikes in the close are treated as bad data and dropped for sponsors and donors.
"""

from collections.abc import Iterable, Iterator
from datetime import date
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, floor, spark_partition_id

from eventimpact.models.keys import SPONSOR_EVENT_KEY
from eventimpact.models.requests import MAX_WINDOW_CALENDAR_DAYS
from eventimpact.models.returns import compute_ticker_returns
from eventimpact.operators.joins import SALT_COL, HotKeys
from eventimpact.quality.feed import detect_price_spikes
from eventimpact.scratch import run_concurrently, materialize
from eventimpact.sources.bars import BAR_KEYS
from eventimpact.studies.controls import compute_moves_across_races, filter_non_sponsors

LOOKBACK_DAYS = 90
# A return window holds one return per calendar day, with the race at index LOOKBACK_DAYS.
SPAN_DAYS = LOOKBACK_DAYS + 1 + MAX_WINDOW_CALENDAR_DAYS
MIN_FIT_DAYS = 20
MIN_DONORS = 2
# Daily log returns are clipped to this for fitting only, so one outlier cannot dominate the weights.
MAX_LOG_RETURN = 0.2
# Candidate ridge penalties, as multiples of the mean eigenvalue of the donors' covariance.
PENALTIES = (0.1, 0.3, 1.0, 3.0, 10.0, 30.0, 100.0, 1000.0)
# Merge fan-in: the number of partitions whose partial sums are combined in one task.
MERGE_WIDTH = 256

MOMENTS_SCHEMA = (
    "race_date date, n_donors bigint, total array<double>, products array<double>"
)
EFFECT_SCHEMA = (
    "ticker string, race_date date, n_donors bigint, n_fit bigint, fit_error_pct double, "
    "actual_pct double, synthetic_pct double"
)


def compute_synthetic_control_effects(
    events: DataFrame, sponsors: DataFrame, bars: DataFrame
) -> DataFrame:
    """Compute each event's actual and synthetic price change across the race, and the difference.

    ``fit_error_pct`` is the control's leave-one-out daily RMSE, a noise level against which to
    judge ``effect_pct``. The control's columns are null with too few pre-race days or donors.
    """
    spark = bars.sparkSession
    events, bars = run_concurrently(
        spark, lambda: materialize(events), lambda: materialize(bars)
    )
    bars = bars.join(
        materialize(detect_price_spikes(bars).select(BAR_KEYS)), BAR_KEYS, "left_anti"
    )
    return_series = materialize(_build_log_return_series(bars))
    treated = compute_moves_across_races(events, bars).join(
        events, SPONSOR_EVENT_KEY, "left_semi"
    )
    treated = treated.drop("exchange", "volume").join(return_series, "ticker")
    moments = _compute_donor_moments(
        filter_non_sponsors(return_series, sponsors), events
    )
    # Salt race dates with many winners across several tasks, replicating their moments to each.
    hot_dates = HotKeys(events, ["race_date"], fan_out=SPAN_DAYS)
    effects = (
        hot_dates.scatter(treated, by=["ticker"])
        .groupBy("race_date", SALT_COL)
        .cogroup(hot_dates.replicate(moments).groupBy("race_date", SALT_COL))
        .applyInPandas(_fit_events, EFFECT_SCHEMA)
    )
    return effects.withColumn("effect_pct", expr("actual_pct - synthetic_pct"))


def _build_log_return_series(bars: DataFrame) -> DataFrame:
    """Collect epoch ``days`` and log returns (``logs``) per ticker, bounded by the date range."""
    daily_return = expr(
        "struct(unix_date(ticker_date) AS day, log1p(return_pct / 100) AS log)"
    )
    daily_returns = collect_list(daily_return)
    returns_by_ticker = (
        compute_ticker_returns(bars).groupBy("ticker").agg(daily_returns.alias("steps"))
    )
    return returns_by_ticker.selectExpr(
        "ticker", "steps.day AS days", "steps.log AS logs"
    )


def _compute_donor_moments(donors: DataFrame, events: DataFrame) -> DataFrame:
    """Compute partial counts, sums and cross-products of donor return windows per race date.

    Sums and cross-product rows hold the clipped returns first, then the unclipped ones. The
    cross-product columns are always the clipped returns, on which the weights are fitted.
    """
    # Safe to collect: at most one entry per calendar day.
    race_dates = [day for (day,) in events.select("race_date").distinct().collect()]

    def compute_partial_moments(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for race_date, windows in zip(
                race_dates, _iter_return_windows(batch, race_dates)
            ):
                has_return = ~np.isnan(windows)
                pre_race = has_return[:, :LOOKBACK_DAYS]
                post_race = has_return[:, LOOKBACK_DAYS + 1 :]
                is_eligible = (pre_race.sum(axis=1) >= MIN_FIT_DAYS) & post_race.any(
                    axis=1
                )
                log_returns = np.nan_to_num(windows[is_eligible])
                stacked = np.hstack([_clip_log_returns(log_returns), log_returns])
                sums = stacked.sum(axis=0), (stacked.T @ stacked[:, :SPAN_DAYS]).ravel()
                yield pd.DataFrame([(race_date, len(log_returns), *sums)])

    def merge_moments(partials: pd.DataFrame) -> pd.DataFrame:
        sums = [partials[name].sum() for name in ("n_donors", "total", "products")]
        return pd.DataFrame([(partials["race_date"].iloc[0], *sums)])

    # Pre-aggregate in groups so the fitting tasks do not receive a matrix from every upstream task.
    return (
        donors.mapInPandas(compute_partial_moments, MOMENTS_SCHEMA)
        .withColumn("group", floor(spark_partition_id() / MERGE_WIDTH))
        .groupBy("race_date", "group")
        .applyInPandas(merge_moments, MOMENTS_SCHEMA)
    )


def _iter_return_windows(
    return_series: pd.DataFrame, race_dates: Iterable[date]
) -> Iterator[np.ndarray]:
    """Yield a series-by-day matrix of log returns around each date, with NaN for missing days."""
    days, log_returns = (
        np.concatenate(return_series[name].to_numpy()) for name in ("days", "logs")
    )
    row_indices = np.repeat(
        np.arange(len(return_series)), return_series["days"].map(len)
    )
    day_order = np.argsort(days)
    for race_date in race_dates:
        start_day = (race_date - date(1970, 1, 1)).days - LOOKBACK_DAYS
        in_window = day_order[
            slice(
                *np.searchsorted(
                    days, [start_day, start_day + SPAN_DAYS], sorter=day_order
                )
            )
        ]
        windows = np.full((len(return_series), SPAN_DAYS), np.nan)
        windows[row_indices[in_window], days[in_window] - start_day] = log_returns[
            in_window
        ]
        yield windows


def _clip_log_returns(log_returns: np.ndarray) -> np.ndarray:
    return np.clip(log_returns, -MAX_LOG_RETURN, MAX_LOG_RETURN)


def _fit_events(events: pd.DataFrame, moments: pd.DataFrame) -> pd.DataFrame:
    if events.empty:
        return pd.DataFrame()
    n_donors = int(moments["n_donors"].sum())
    means = sum(moments["total"], np.zeros(2 * SPAN_DAYS)) / max(n_donors, 1)
    mean_products = sum(moments["products"], np.zeros(2 * SPAN_DAYS**2)) / max(
        n_donors, 1
    )
    clipped_mean, raw_mean = np.split(means, 2)
    covariances = mean_products.reshape(-1, SPAN_DAYS) - np.outer(means, clipped_mean)
    clipped_cov, cross_cov = np.split(covariances, 2)
    (windows,) = _iter_return_windows(events, events["race_date"].unique())

    # Stocks on one exchange trade on the same days, so most events reuse a cached decomposition.
    @lru_cache(maxsize=64)
    def decompose_covariance(days: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        return np.linalg.eigh(clipped_cov[np.ix_(days, days)])

    rows = []
    for event, sponsor_returns in zip(events.itertuples(), _clip_log_returns(windows)):
        effect_start = LOOKBACK_DAYS + (event.before_date - event.race_date).days + 1
        effect_days = slice(
            effect_start, effect_start + (event.after_date - event.before_date).days
        )
        fit_days = np.flatnonzero(~np.isnan(sponsor_returns[:effect_start]))
        error_pct = synthetic_pct = None
        if n_donors >= MIN_DONORS and len(fit_days) >= MIN_FIT_DAYS:
            dual_coefs, rmse = _fit_ridge_dual(
                *decompose_covariance(tuple(fit_days)),
                (sponsor_returns - clipped_mean)[fit_days]
            )
            synthetic_returns = (
                raw_mean[effect_days] + cross_cov[effect_days, fit_days] @ dual_coefs
            )
            error_pct = 100 * rmse
            synthetic_pct = 100 * np.expm1(synthetic_returns.sum())
        fit_stats = n_donors, len(fit_days), error_pct
        rows.append(
            (event.ticker, event.race_date, *fit_stats, event.change_pct, synthetic_pct)
        )
    return pd.DataFrame(rows)


def _fit_ridge_dual(
    eigenvalues: np.ndarray, eigenvectors: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, float]:
    """Select the penalty by leave-one-out RMSE and return its dual ridge coefficients and RMSE."""
    penalties = np.array(PENALTIES) * max(eigenvalues.mean(), 1e-12)
    inv_eigenvalues = 1 / (np.maximum(eigenvalues, 0)[:, None] + penalties)
    dual_coefs = eigenvectors @ (inv_eigenvalues * (eigenvectors.T @ target)[:, None])
    loo_rmse = np.sqrt(
        np.mean((dual_coefs / (eigenvectors**2 @ inv_eigenvalues)) ** 2, axis=0)
    )
    return dual_coefs[:, loo_rmse.argmin()], float(loo_rmse.min())
