"""Named event study queries."""

from pyspark.sql import DataFrame, SparkSession

from eventimpact.dataset import Dataset
from eventimpact.models.keys import TEAM_DATE_KEY
from eventimpact.models.requests import build_price_requests, get_sponsor_events
from eventimpact.models.returns import compute_ticker_returns, with_market_return
from eventimpact.models.staging import stage_results
from eventimpact.scratch import run_concurrently, materialize
from eventimpact.studies import (
    backtest,
    controls,
    market,
    portfolios,
    reactions,
    synthetic,
)


def daily_returns(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute daily ticker and market returns, the baseline for measuring race effects."""
    return with_market_return(
        compute_ticker_returns(Dataset(spark, data_dir, **options).bars)
    )


def abnormal_returns(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each sponsor's post-race return in excess of the market model's prediction."""
    dataset = Dataset(spark, data_dir, **options)
    events, returns = run_concurrently(
        spark,
        lambda: materialize(get_sponsor_events(dataset.requests)),
        lambda: with_market_return(compute_ticker_returns(dataset.bars)),
    )
    return market.fit_market_model(events, returns)


def race_vs_ordinary_days(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Test whether a sponsor's first returns after races differ from its returns on other days."""
    dataset = Dataset(spark, data_dir, **options)
    return market.compare_race_day_returns(
        dataset.requests, compute_ticker_returns(dataset.bars)
    )


def event_price_paths(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the mean price path five trading days either side of a race, by finish band."""
    dataset = Dataset(spark, data_dir, **options)
    return reactions.compute_mean_paths(
        reactions.compute_path_points(dataset.results, dataset.prices)
    )


def volume_range_reaction(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare trading volume and daily price range before and after each race."""
    return reactions.compute_activity_change(Dataset(spark, data_dir, **options).prices)


def overlapping_race_windows(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Measure how much each event is confounded by other races of the sponsor's teams."""
    return reactions.find_overlapping_races(Dataset(spark, data_dir, **options).prices)


def team_portfolio_index(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build a daily equal-weighted stock index of each team's sponsors."""
    dataset = Dataset(spark, data_dir, **options)
    return portfolios.build_team_index(
        dataset.teams, dataset.sponsors, compute_ticker_returns(dataset.bars)
    )


def cosponsor_correlation(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute return correlations between companies that sponsor the same team."""
    dataset = Dataset(spark, data_dir, **options)
    return portfolios.compute_return_correlations(
        dataset.sponsors, compute_ticker_returns(dataset.bars)
    )


def matched_control_variation(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compute each sponsor's price change across a race minus the most similar non-sponsor's."""
    dataset = Dataset(spark, data_dir, **options)
    events = materialize(get_sponsor_events(dataset.requests))
    return controls.match_control_moves(events, dataset.sponsors, dataset.bars)


def synthetic_control_effect(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compute each sponsor's price change across a race win minus its synthetic control's."""
    dataset = Dataset(spark, data_dir, **options)
    wins = stage_results(dataset.feed_results).accepted.filter("position = 1")
    requests = build_price_requests(
        wins.select(TEAM_DATE_KEY).distinct(), dataset.teams, dataset.sponsors
    )
    return synthetic.compute_synthetic_control_effects(
        get_sponsor_events(requests), dataset.sponsors, dataset.bars
    )


def podium_strategy_backtest(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Backtest buying podium teams' sponsors at the next open and shorting the rest."""
    dataset = Dataset(spark, data_dir, **options)
    return backtest.compute_podium_spreads(dataset.results, dataset.prices)
