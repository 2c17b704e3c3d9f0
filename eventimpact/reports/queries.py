"""Named queries for the dashboard and mart summaries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eventimpact.dataset import Dataset
from eventimpact.models import histories
from eventimpact.models.keys import MART_KEY, SEASON_KEY
from eventimpact.models.tables import MART, STAGED_PRICES
from eventimpact.plans.transform import transform
from eventimpact.reports import dashboard, moves, summaries
from eventimpact.reports.adhoc import run_sql

DEFAULT_RACE_SQL = (
    "SELECT * FROM ticker_variation WHERE season = :season AND race_name = :race_name"
)
DEFAULT_RACE_PARAMS = {"season": 2025, "race_name": "Warden's Reach Grand Prix"}


def race_analysis_report(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the dashboard's metric tiles for every team, race and ticker."""
    dataset = Dataset(spark, data_dir, **options)
    return dashboard.build_metric_tiles(
        dataset.saved_mart, dataset.prices, dataset.teams
    )


def team_race_page(
    spark: SparkSession,
    data_dir: str,
    season: int = DEFAULT_RACE_PARAMS["season"],
    race_name: str = DEFAULT_RACE_PARAMS["race_name"],
    constructor: str | None = None,
    **options,
) -> DataFrame:
    """Return ranked sponsors and their chart bars for one team and race, read from the store.

    ``constructor`` defaults to the race's first team by id. Writes to the store only if the mart
    does not exist yet.
    """
    dataset = Dataset(spark, data_dir, **options)
    if not dataset.store.snapshot().has(MART):
        transform(
            dataset.store, dataset.raw_results, dataset.raw_prices, dataset.strict
        )
    snapshot = dataset.store.snapshot()
    race_rows = snapshot.read(MART).filter(
        (col("season") == season) & (col("race_name") == race_name)
    )
    if constructor is None:
        constructor = race_rows.agg(F.min("constructor")).first()[0]
    team_filter = col("constructor") == constructor
    selected_rows = race_rows.filter(team_filter)
    chart_prices = snapshot.read(
        STAGED_PRICES, MART.partitions_of(selected_rows)
    ).filter(team_filter)
    return dashboard.build_sponsor_charts(
        selected_rows, chart_prices, snapshot.read(STAGED_PRICES)
    )


def season_avg_variation(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank teams within each season by mean price change across all their sponsors and races."""
    return dashboard.rank_teams(Dataset(spark, data_dir, **options).mart, SEASON_KEY)


def race_avg_variation(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank teams within each season and race name by their sponsors' mean price change."""
    return dashboard.rank_teams(
        Dataset(spark, data_dir, **options).mart, dashboard.RACE_NAME_KEYS
    )


def sponsor_leaderboard(
    spark: SparkSession, data_dir: str, constructor: str | None = None, **options
) -> DataFrame:
    """Rank each team's sponsors per race by price change and label them green or red.

    If ``constructor`` is given, only that team is read and ranked.
    """
    mart = Dataset(spark, data_dir, **options).mart
    if constructor is not None:
        mart = mart.filter(col("constructor") == constructor)
    return dashboard.rank_sponsors(mart)


def price_history(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the bars for all line and candlestick charts, with day offsets from the race date."""
    return dashboard.build_chart_bars(Dataset(spark, data_dir, **options).prices)


def list_constructors(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the selectable teams with their display names."""
    dataset = Dataset(spark, data_dir, **options)
    return dashboard.get_team_options(dataset.mart_races, dataset.teams)


def list_races(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the selectable races for each team and season, numbered in round order."""
    return dashboard.get_race_options(Dataset(spark, data_dir, **options).mart_races)


def list_tickers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the selectable tickers for each team, with their currency and any currency conflicts."""
    dataset = Dataset(spark, data_dir, **options)
    return dashboard.get_ticker_options(dataset.mart, dataset.prices)


def race_date_lookup(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the chart's reference race date for each team, season and race name."""
    return dashboard.get_first_race_per_name(
        Dataset(spark, data_dir, **options).mart_races
    ).drop("round")


def ticker_currency(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the display currency for each stored ticker."""
    return histories.get_ticker_currencies(Dataset(spark, data_dir, **options).prices)


def history_bounds(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the first and last date on each chart's axis, along with its race date."""
    return histories.get_date_bounds(Dataset(spark, data_dir, **options).prices)


def ticker_metrics(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the closes, price change and best finish per team, season, race name and ticker."""
    return dashboard.get_selection_metrics(Dataset(spark, data_dir, **options).mart)


def variation_direction(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the mart with a direction column: green for a gain, otherwise red."""
    return dashboard.with_direction(Dataset(spark, data_dir, **options).mart)


def metric_labels(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Format each mart row's closes and price change as labels, e.g. 'USD 12.30' and '-1.25%'."""
    dataset = Dataset(spark, data_dir, **options)
    labelled = dashboard.with_labels(dataset.saved_mart, dataset.prices)
    return labelled.select(*MART_KEY, "best_position", *dashboard.LABEL_COLUMNS)


def scan_table_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = DEFAULT_RACE_SQL,
    values: Mapping[str, object] = DEFAULT_RACE_PARAMS,
    **options,
) -> DataFrame:
    """Run parameterized SQL over the model tables; by default, select one race's mart rows."""
    return run_sql(Dataset(spark, data_dir, **options), statement, values)


def variation_by_finish(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Summarize price changes per season after wins, podiums, top-ten and lower finishes."""
    return summaries.summarize_by_finish(Dataset(spark, data_dir, **options).saved_mart)


def variation_by_surprise(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Summarize price changes by finish versus expectation, as expected finishes are priced in."""
    dataset = Dataset(spark, data_dir, **options)
    return summaries.summarize_by_surprise(dataset.results, dataset.saved_mart)


def variation_rollup(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Roll up the mart at four grains, from team-season to grand total."""
    return summaries.build_rollup(Dataset(spark, data_dir, **options).mart)


def team_form_trend(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each team's finishes and sponsor moves over time, with a moving average and streaks."""
    return summaries.compute_form_trend(Dataset(spark, data_dir, **options).mart)


def driver_variation(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return mean price change per racing driver and season, overall and when ahead of teammates."""
    dataset = Dataset(spark, data_dir, **options)
    return summaries.summarize_by_driver(dataset.results, dataset.mart)


def sponsor_race_moves(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return one price move per sponsor and race date, regardless of how many teams it sponsors."""
    return moves.compute_race_moves(Dataset(spark, data_dir, **options).saved_mart)


def sponsor_scorecard(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each sponsor's mean move, mean move after wins and compounded growth per year."""
    return moves.build_scorecard(sponsor_race_moves(spark, data_dir, **options))


def top_movers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the ten largest sponsor gains and ten largest losses for each month."""
    return moves.get_top_moves(sponsor_race_moves(spark, data_dir, **options))


def variation_outliers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find each ticker's outlier moves, likely caused by bad price data or unrelated news."""
    return moves.detect_outliers(sponsor_race_moves(spark, data_dir, **options))
