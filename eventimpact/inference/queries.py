"""Named statistical queries and model fits."""

from pyspark.sql import DataFrame, SparkSession

from eventimpact.dataset import Dataset
from eventimpact.inference import association, clusters, resampling, sketches
from eventimpact.inference.classifier import backtest_direction
from eventimpact.inference.effects import fit_team_and_date_effects
from eventimpact.inference.screening import screen_podium_moves
from eventimpact.models.mart import compute_team_race_averages
from eventimpact.reports.moves import compute_race_moves
from eventimpact.studies.reactions import compute_path_points


def position_variation_correlation(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Correlate position and price change per season; negative if better finishes gain more."""
    return association.compute_finish_correlation(
        Dataset(spark, data_dir, **options).saved_mart
    )


def variation_regression(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Regress price change on finishing position and a win indicator for each season."""
    return association.fit_finish_regression(Dataset(spark, data_dir, **options).mart)


def team_effects_net_of_dates(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Decompose sponsors' price moves into team effects and race-date effects."""
    return fit_team_and_date_effects(
        compute_team_race_averages(Dataset(spark, data_dir, **options).mart)
    )


def bootstrap_team_intervals(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Bootstrap a 95% confidence interval for the season average of each team with 5+ races."""
    return resampling.bootstrap_season_intervals(
        Dataset(spark, data_dir, **options).mart
    )


def podium_permutation_test(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Test per series whether podium teams' sponsors outperform, permuting within each race."""
    return resampling.run_podium_permutation_test(
        compute_team_race_averages(Dataset(spark, data_dir, **options).mart)
    )


def sponsor_discovery_screen(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Test each sponsor for a price reaction to podiums, with false discovery rate correction."""
    return screen_podium_moves(
        compute_race_moves(Dataset(spark, data_dir, **options).saved_mart)
    )


def approx_variation_quantiles(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Estimate seven percentiles of each season's price changes in a single pass."""
    return sketches.estimate_season_quantiles(Dataset(spark, data_dir, **options).mart)


def approx_distinct_coverage(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct ticker and bar counts."""
    dataset = Dataset(spark, data_dir, **options)
    with dataset.store.update() as txn:
        monthly_sketches = sketches.month_sketches(dataset.prices)
        txn.replace(sketches.MONTH_SKETCHES, monthly_sketches, clustered=True)
    return sketches.estimate_period_coverage(
        dataset.store.read(sketches.MONTH_SKETCHES)
    )


def heavy_tickers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the tickers that each account for at least 0.4% of the stored price rows."""
    return sketches.find_frequent_tickers(
        Dataset(spark, data_dir, **options).raw_prices
    )


def direction_classifier(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Predict the probability of a higher close after recent races, training on earlier ones."""
    dataset = Dataset(spark, data_dir, **options)
    return backtest_direction(dataset.store, dataset.saved_mart)


def reaction_clusters(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Cluster sponsors into four groups by their share price reaction to podium finishes."""
    dataset = Dataset(spark, data_dir, **options)
    paths = clusters.compute_podium_paths(
        compute_path_points(dataset.results, dataset.prices)
    )
    return clusters.cluster_paths(dataset.store, paths)
