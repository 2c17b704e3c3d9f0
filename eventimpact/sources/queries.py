"""Named queries that parse the source feeds and the sponsor list."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, zeroifnull

from eventimpact.dataset import Dataset
from eventimpact.scratch import new_scratch_dir
from eventimpact.sources import payloads
from eventimpact.sources.bars import normalize_deliveries, get_requested_bars
from eventimpact.sources.sponsor_csv import read_sponsor_csv, write_sponsor_csv


def scan_race_calendar(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each season's race calendar with its latest completed round."""
    return Dataset(spark, data_dir, **options).calendar


def completed_races(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the races scheduled on or before the as-of date."""
    calendar = Dataset(spark, data_dir, **options).calendar
    return calendar.filter("completed").drop("completed", "latest_round")


def latest_completed_round(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each season's highest completed round, or 0 before its first race."""
    return payloads.get_latest_rounds(Dataset(spark, data_dir, **options).calendar)


def scan_race_results(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return all races in the latest valid results responses, due or not, with finisher counts."""
    races = payloads.parse_nested_results(
        Dataset(spark, data_dir, **options).current_payloads
    )
    return races.withColumn("n_results", zeroifnull(array_size("results"))).drop(
        "results"
    )


def flatten_results(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Flatten the feed results for completed rounds into one untyped row per race and finisher."""
    return Dataset(spark, data_dir, **options).feed_results.drop(
        "asked_season", "asked_round"
    )


def scan_constructors(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each season's teams from the feed, with display names from the team lookup."""
    dataset = Dataset(spark, data_dir, **options)
    feed_teams = payloads.parse_season_teams(dataset.current_payloads)
    return feed_teams.join(dataset.teams, "constructor", "left").select(
        *feed_teams.columns, "display_name"
    )


def scan_sponsors(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Round-trip the sponsor list through CSV, preserving its values."""
    scratch_dir = new_scratch_dir(spark, "sponsors")
    write_sponsor_csv(Dataset(spark, data_dir, **options).sponsors, scratch_dir)
    return read_sponsor_csv(spark, scratch_dir)


def scan_price_bars(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the latest price delivery per ticker and exchange-local trading day."""
    return Dataset(spark, data_dir, **options).bars


def scan_requested_prices(
    spark: SparkSession,
    data_dir: str,
    tickers: DataFrame | Iterable[str] | None = None,
    start: date = date(2026, 3, 2),
    end: date = date(2026, 3, 16),
    **options,
) -> DataFrame:
    """Return daily bars for ``tickers`` in a date range, or a 'no_data' row if a ticker has none.

    ``tickers`` is an iterable or a DataFrame with a ``ticker`` column, and defaults to the symbols
    in the sponsor list. ``end`` is exclusive.
    """
    dataset = Dataset(spark, data_dir, **options)
    if tickers is None:
        tickers = dataset.sponsors.selectExpr("yfinance_ticker AS ticker")
    elif not isinstance(tickers, DataFrame):
        tickers = spark.createDataFrame(
            [(ticker,) for ticker in tickers], "ticker string"
        )
    return get_requested_bars(
        dataset.deliveries, dataset.exchanges, tickers, start, end
    )


def trading_date(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the exchange-local trading date of each price delivery."""
    dataset = Dataset(spark, data_dir, **options)
    normalized = normalize_deliveries(dataset.deliveries, dataset.exchanges)
    return normalized.select("bar_id", "ticker", "exchange", "ticker_date")
