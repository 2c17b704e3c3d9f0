"""Named data quality queries. Most return one row per issue, so an empty result is a pass."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from eventimpact.dataset import Dataset
from eventimpact.models.teams import require_known_teams
from eventimpact.operators.validation import find_duplicate_keys
from eventimpact.quality import feed, results, sponsor_list, stored
from eventimpact.settings import estimate_sort_partitions
from eventimpact.sources.bars import daily_bars, prefilter_deliveries


def duplicate_grain_check(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find duplicate (season, constructor, race_name, ticker) keys in the mart."""
    mart = Dataset(spark, data_dir, **options).mart
    return find_duplicate_keys(mart, ["season", "constructor", "race_name", "ticker"])


def team_name_strict(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find team ids with no display name in stored or landed results; raise on any if strict."""
    dataset = Dataset(spark, data_dir, **options)
    unknown_teams = results.count_unknown_team_rows(
        dataset.raw_results, dataset.feed_results, dataset.teams
    )
    if dataset.strict:
        require_known_teams(unknown_teams, dataset.teams)
    return unknown_teams


def missing_rounds(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find due rounds whose results have not landed, with the number of fetch attempts."""
    dataset = Dataset(spark, data_dir, **options)
    raw_payloads = dataset.source("api_payloads")
    return results.find_missing_rounds(
        dataset.calendar, raw_payloads, dataset.current_payloads
    )


def rescheduled_races(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find rounds whose date, and therefore price window, changed after first being scheduled."""
    return results.find_rescheduled_rounds(Dataset(spark, data_dir, **options).payloads)


def price_coverage(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count the sponsors covered by the price feed for each team and race."""
    return feed.compute_coverage_by_team(Dataset(spark, data_dir, **options).coverage)


def mart_dropouts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find stored price histories that produce no price change, with the reason."""
    dataset = Dataset(spark, data_dir, **options)
    return stored.find_excluded_histories(dataset.results, dataset.prices)


def sponsor_list_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find sponsor list lines inconsistent with other lines, lookup tables or the price feed."""
    dataset = Dataset(spark, data_dir, **options)
    return sponsor_list.find_line_issues(
        dataset.sponsors, dataset.teams, dataset.exchanges, dataset.deliveries
    )


def bar_quality_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Store valid price deliveries, and quarantine and return the invalid ones."""
    dataset = Dataset(spark, data_dir, **options)
    quarantined = feed.quarantine_deliveries(
        dataset.store, dataset.deliveries, dataset.exchanges
    )
    return quarantined.select("bar_id", "ticker", "reason")


def price_spike_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find one-day price spikes that row-level validation misses but that would distort averages."""
    return feed.detect_price_spikes(Dataset(spark, data_dir, **options).bars)


def bar_restatements(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find closes that the price feed restated after delivery; stored copies may be stale."""
    dataset = Dataset(spark, data_dir, **options)
    return feed.find_restated_bars(dataset.deliveries, dataset.exchanges)


def price_gap_runs(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find runs of trading days with no close for a ticker, due to suspensions or feed gaps."""
    return feed.find_gap_runs(Dataset(spark, data_dir, **options).bars)


def delisted_sponsors(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find sponsor tickers that have stopped trading or never traded."""
    dataset = Dataset(spark, data_dir, **options)
    return sponsor_list.find_inactive_tickers(
        dataset.sponsors, dataset.bars, dataset.as_of
    )


def store_feed_reconciliation(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Reconcile stored bars against what a reload would write, per team and race."""
    dataset = Dataset(spark, data_dir, **options)
    # Most stored rows predate the feed. Broadcast the feed's race dates (a small set, bounded by
    # the calendar) to filter out those rows before the shuffle.
    race_dates = broadcast(dataset.saved_requests.select("race_date").distinct())
    return stored.reconcile_stored_prices(
        dataset.prices.join(race_dates, "race_date", "left_semi"), dataset.window_bars
    )


def trading_date_shift(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find requests whose closes would be wrong if bars were dated in UTC."""
    dataset = Dataset(spark, data_dir, **options)
    deliveries = prefilter_deliveries(dataset.deliveries, dataset.saved_requests)
    num_partitions = estimate_sort_partitions(deliveries)
    local_bars, utc_bars = (
        daily_bars(deliveries, exchanges, num_partitions)
        for exchanges in (dataset.exchanges, None)
    )
    return feed.find_shifted_closes(
        dataset.saved_requests, local_bars, utc_bars, 2 * num_partitions
    )
