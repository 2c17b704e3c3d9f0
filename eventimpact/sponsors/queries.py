"""Named queries over the sponsor list, its change log and the sponsorship network."""

from pyspark.sql import DataFrame, SparkSession

from eventimpact.dataset import Dataset
from eventimpact.models.mart import build_mart_from_bars
from eventimpact.models.requests import SPONSORSHIP_KEYS, get_team_race_dates
from eventimpact.models.staging import stage_results
from eventimpact.models.tables import MERGED_SPONSORS
from eventimpact.scratch import run_concurrently, materialize
from eventimpact.sponsors import edits, network
from eventimpact.sponsors.names import resolve_leads, resolve_lines


def merge_sponsor_edits(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Merge the effective edits into the sponsor list and store the result for later loads."""
    dataset = Dataset(spark, data_dir, **options)
    edits.merge_edits(
        dataset.store, dataset.source("sponsors"), dataset.sponsor_edits, dataset.as_of
    )
    merged = dataset.store.read(MERGED_SPONSORS)
    return merged.select(
        *SPONSORSHIP_KEYS, "sponsor", "ticker", "exchange", "currency", "edit_id"
    )


def sponsorship_periods(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build and store the active sponsorship periods for each team and ticker."""
    dataset = Dataset(spark, data_dir, **options)
    periods = edits.build_active_periods(
        dataset.source("sponsors"), dataset.sponsor_edits
    )
    with dataset.store.update() as transaction:
        transaction.replace(edits.SPONSORSHIP_PERIODS, periods, clustered=True)
    return dataset.store.read(edits.SPONSORSHIP_PERIODS)


def point_in_time_variation(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build the mart from the feeds, using only the sponsorships active on each race date."""
    dataset = Dataset(spark, data_dir, **options)
    results, periods = run_concurrently(
        spark,
        lambda: materialize(dataset.feed_results),
        lambda: materialize(
            edits.build_active_periods(
                dataset.source("sponsors"), dataset.sponsor_edits
            )
        ),
    )
    requests = materialize(
        edits.build_race_day_requests(
            get_team_race_dates(results), dataset.teams, periods
        )
    )
    return build_mart_from_bars(
        stage_results(results).accepted, requests, dataset.bars_for(requests)
    )


def sponsorship_change_moves(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compute price moves around sponsorship starts and ends, as a baseline for race moves."""
    dataset = Dataset(spark, data_dir, **options)
    periods = edits.build_active_periods(
        dataset.source("sponsors"), dataset.sponsor_edits
    )
    changes = materialize(edits.build_change_windows(periods))
    return edits.compute_moves_at_changes(changes, dataset.bars_for(changes))


def shared_sponsor_rivals(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the team pairs that share sponsor tickers in a season, with their Jaccard overlap."""
    return network.compute_sponsor_overlap(Dataset(spark, data_dir, **options).mart)


def sponsor_network_components(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Find the connected components of teams linked by shared sponsors."""
    return network.find_team_components(Dataset(spark, data_dir, **options).sponsors)


def sponsor_centrality(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the PageRank centrality of each team and ticker in the sponsorship network."""
    return network.compute_centrality(Dataset(spark, data_dir, **options).sponsors)


def sponsor_name_resolution(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Resolve sponsors to a company and symbol, handling brands, typos and missing symbols."""
    dataset = Dataset(spark, data_dir, **options)
    return resolve_lines(dataset.sponsors, dataset.sponsor_edits)


def sponsor_lead_resolution(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Match each unresolved sponsor lead to a listed company by name, where possible."""
    dataset = Dataset(spark, data_dir, **options)
    return resolve_leads(
        dataset.source("sponsor_leads"), dataset.sponsors, dataset.sponsor_edits
    )
