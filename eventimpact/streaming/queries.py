"""Named streaming jobs. Each processes new data since its last run and returns its output table.

Set ``every`` to a trigger interval such as '5 minutes' to keep a job running instead.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eventimpact.dataset import Dataset
from eventimpact.models.tables import MART
from eventimpact.store import Transaction
from eventimpact.streaming import bars, closes, outages
from eventimpact.streaming.loading import load_responses
from eventimpact.streaming.runner import read_source_stream, run_stream


def incremental_stream(
    spark: SparkSession, data_dir: str, every: str | None = None, **options
) -> DataFrame:
    """Incrementally load API responses and their corrections, and return the mart."""
    dataset = Dataset(spark, data_dir, **options)

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        # Create a new Dataset per batch to pick up newly landed prices and the current date.
        load_responses(txn, batch, Dataset(batch.sparkSession, data_dir, **options))

    run_stream(
        read_source_stream(dataset, "api_payloads"),
        dataset.store,
        "answers",
        apply_batch,
        every,
    )
    return dataset.store.read(MART)


def stream_bar_upsert(
    spark: SparkSession, data_dir: str, every: str | None = None, **options
) -> DataFrame:
    """Upsert one bar per ticker and trading day from the price feed, with its delivery count."""
    dataset = Dataset(spark, data_dir, **options)
    apply_batch = partial(bars.upsert_bars, exchanges=dataset.exchanges)
    run_stream(
        read_source_stream(dataset, "price_bars"),
        dataset.store,
        "daily_bars",
        apply_batch,
        every,
    )
    return dataset.store.read(bars.DAILY_BARS).drop("fetched_at")


def stream_weekly_candles(
    spark: SparkSession, data_dir: str, every: str | None = None, **options
) -> DataFrame:
    """Maintain weekly candlesticks from the price feed, excluding superseded deliveries."""
    dataset = Dataset(spark, data_dir, **options)
    apply_batch = partial(bars.update_candles, exchanges=dataset.exchanges)
    run_stream(
        read_source_stream(dataset, "price_bars"),
        dataset.store,
        "weekly_candles",
        apply_batch,
        every,
    )
    return dataset.store.read(bars.WEEKLY_CANDLES).drop("version")


def stream_event_closes(
    spark: SparkSession, data_dir: str, every: str | None = None, **options
) -> DataFrame:
    """Maintain each history's pre- and post-race closes; a null date marks a pending close."""
    dataset = Dataset(spark, data_dir, **options)
    prices = read_source_stream(dataset, "raw_ticker_data")
    run_stream(prices, dataset.store, "event_closes", closes.update_closes, every)
    return dataset.store.read(closes.EVENT_CLOSES)


def stream_season_leaderboard(
    spark: SparkSession, data_dir: str, every: str | None = None, **options
) -> DataFrame:
    """Maintain each team's season average from results and prices that arrive independently."""
    dataset = Dataset(spark, data_dir, **options)
    combined = closes.union_raw_streams(
        read_source_stream(dataset, "raw_race_results"),
        read_source_stream(dataset, "raw_ticker_data"),
    )
    run_stream(
        combined, dataset.store, "season_overview", closes.update_overview, every
    )
    return dataset.store.read(closes.SEASON_OVERVIEW).drop("version")


def stream_feed_outages(
    spark: SparkSession, data_dir: str, every: str | None = None, **options
) -> DataFrame:
    """Track racing API outages per series as responses arrive."""
    dataset = Dataset(spark, data_dir, **options)
    payloads = read_source_stream(dataset, "api_payloads")
    run_stream(payloads, dataset.store, "feed_outages", outages.update_outages, every)
    return dataset.store.read(outages.OUTAGES)
