"""Named queries that show each step from results to the mart, without writing to a store."""

from pyspark.sql import DataFrame, SparkSession

from eventimpact.dataset import Dataset
from eventimpact.models import histories, mart, progress, requests, staging
from eventimpact.models.keys import HISTORY_KEY
from eventimpact.models.teams import with_display_name


def last_loaded_round(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the highest stored round of each season."""
    return progress.get_latest_loaded_rounds(
        Dataset(spark, data_dir, **options).raw_results
    )


def pending_rounds(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the rounds that the next incremental load would fetch."""
    dataset = Dataset(spark, data_dir, **options)
    return progress.get_rounds_to_load(dataset.calendar, dataset.raw_results)


def event_pairs(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the distinct teams and race dates in the feed's results, used to fetch prices."""
    return requests.get_team_race_dates(
        Dataset(spark, data_dir, **options).feed_results
    ).dropna()


def business_day_window(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each calendar race's price window: five business days before and after."""
    calendar = Dataset(spark, data_dir, **options).calendar
    return requests.with_event_window(calendar.drop("completed", "latest_round"))


def team_name_lenient(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return staged results with the team's display name, or its id if the team is unknown."""
    dataset = Dataset(spark, data_dir, **options)
    return with_display_name(dataset.results, dataset.teams)


def sponsors_of_team(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the sponsor tickers for each team id, joined on exact display name."""
    dataset = Dataset(spark, data_dir, **options)
    team_tickers = requests.get_listed_tickers(dataset.sponsors).join(
        dataset.teams, "display_name"
    )
    return team_tickers.select("constructor", "display_name", "ticker")


def attach_currency(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return every listed team and ticker with the currency its prices are stored under."""
    sponsors = Dataset(spark, data_dir, **options).sponsors
    return requests.with_listed_currency(
        requests.get_listed_tickers(sponsors), sponsors
    )


def event_sponsors(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return one price request per race date, team and ticker, with its currency and window."""
    return Dataset(spark, data_dir, **options).requests


def ticker_fetch_plan(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the date ranges to fetch from a price provider, merged to avoid duplicate downloads."""
    return requests.build_fetch_ranges(Dataset(spark, data_dir, **options).requests)


def event_window_join(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the daily bars within each price request's window."""
    return Dataset(spark, data_dir, **options).window_bars


def covered_requests(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the price requests that have bars in the feed, with their bar counts."""
    return Dataset(spark, data_dir, **options).coverage.filter("n_bars > 0")


def missing_price_report(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the price requests with no bars for their ticker in the window."""
    coverage = Dataset(spark, data_dir, **options).coverage
    return coverage.filter("n_bars = 0").drop("n_bars", "two_sided")


def flatten_prices(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the raw price rows that a full load would store."""
    return staging.to_raw_prices(Dataset(spark, data_dir, **options).window_bars)


def flatten_prices_legacy(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return a load's price rows in the legacy schema, which has no race date or currency."""
    return staging.to_legacy_prices(Dataset(spark, data_dir, **options).window_bars)


def split_before_after(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Label staged prices as before or after their race, excluding race-day bars."""
    return histories.with_race_side(Dataset(spark, data_dir, **options).prices)


def rank_before(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank each history's closes before the race, newest first."""
    return histories.rank_closes_on_side(
        Dataset(spark, data_dir, **options).prices, "before"
    )


def rank_after(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank each history's closes after the race, oldest first."""
    return histories.rank_closes_on_side(
        Dataset(spark, data_dir, **options).prices, "after"
    )


def asof_before(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each history's last trading day before the race, with its close."""
    closes = mart.get_history_closes(Dataset(spark, data_dir, **options).prices)
    return closes.filter("before_date IS NOT NULL").select(
        *HISTORY_KEY, "before_date", "before_close"
    )


def asof_after(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each history's first trading day after the race, with its close."""
    closes = mart.get_history_closes(Dataset(spark, data_dir, **options).prices)
    return closes.filter("after_date IS NOT NULL").select(
        *HISTORY_KEY, "after_date", "after_close"
    )


def pct_change(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the price change of every two-sided history, with or without a matching race result."""
    closes = mart.get_history_closes(Dataset(spark, data_dir, **options).prices)
    return closes.filter(mart.TWO_SIDED_CONDITION).select(
        *HISTORY_KEY, *mart.CLOSE_COLUMNS
    )


def best_position(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each team's best finishing position in each stored race."""
    return mart.best_positions(Dataset(spark, data_dir, **options).results)


def event_price_join(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Join each driver's result to the closes of each of their team's sponsors."""
    dataset = Dataset(spark, data_dir, **options)
    joined = mart.join_closes(dataset.results, dataset.prices)
    return joined.select(
        *dataset.results.columns, "ticker", "before_close", "after_close"
    )
