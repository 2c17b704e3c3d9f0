"""Repairs for data that incremental loads skip: missing or late prices and corrected results."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, expr, lit, when

from eventimpact.dataset import Dataset
from eventimpact.functions.parsing import parse_unsigned_int
from eventimpact.models.keys import HISTORY_BAR_KEY, ROUND_KEY, TEAM_DATE_KEY
from eventimpact.models.requests import with_event_window
from eventimpact.models.staging import stage_prices, stage_results
from eventimpact.models.tables import RAW_PRICES, RAW_RESULTS
from eventimpact.operators.joins import split_by_hash
from eventimpact.plans.loads import require_batch_store
from eventimpact.plans.prices import PriceFetch, finalize_load
from eventimpact.plans.transform import refresh_models
from eventimpact.scratch import run_concurrently, materialize, temporary_scratch
from eventimpact.store import Transaction, Table

RESULT_CHANGES = Table(
    "result_changes",
    "series string, season int, round int, driver string, old_position int, new_position int, "
    "outcome string, merged_on date",
)


def fill_price_gaps(data: Dataset) -> DataFrame:
    """Backfill prices for the teams and race dates that have results but no price rows.

    These gaps occur when a loader fails between writing results and writing prices. Returns the
    added bars.
    """
    with data.store.update() as txn, temporary_scratch():
        fetch = backfill_missing_prices(txn, data)
        finalize_load(txn, data, fetch)
    return fetch.bars


def upsert_open_windows(data: Dataset) -> DataFrame:
    """Refetch prices for races that were loaded before their event window closed.

    These races are refetched on every run, since a bar may arrive or be corrected at any later
    time. Bars are upserted by history key and date. Returns the bars, with an ``outcome`` of
    'updated' or 'inserted'.
    """
    with data.store.update() as txn, temporary_scratch():
        fetch = refresh_open_windows(txn, data)
        finalize_load(txn, data, fetch)
    previous_prices = data.store.snapshot(txn.version).read(
        RAW_PRICES, txn.replaced(RAW_PRICES)
    )
    candidate_prices, _ = split_by_hash(
        stage_prices(previous_prices).accepted, fetch.bars, TEAM_DATE_KEY
    )
    existing_keys = candidate_prices.select(
        *HISTORY_BAR_KEY, lit("updated").alias("outcome")
    )
    return fetch.bars.join(existing_keys.distinct(), HISTORY_BAR_KEY, "left").fillna(
        "inserted", "outcome"
    )


def apply_result_corrections(data: Dataset) -> DataFrame:
    """Overwrite the stored races that also appear in the feed, and log position changes.

    A corrected race keeps its ``loaded_on``, since its prices are not refreshed. Returns the
    change log rows written by this run.
    """
    with data.store.update() as txn, temporary_scratch():
        require_batch_store(txn)
        correct_results(txn, data)
        refresh_models(txn, data.strict, create=False)
    return txn.last_written(RESULT_CHANGES).drop("merged_on")


def backfill_missing_prices(txn: Transaction, data: Dataset) -> PriceFetch:
    """Append the missing raw prices. This is the write step of ``fill_price_gaps``."""
    result_keys = (
        stage_results(txn.read(RAW_RESULTS)).accepted.select(TEAM_DATE_KEY).distinct()
    )
    price_keys = (
        stage_prices(txn.read(RAW_PRICES)).accepted.select(TEAM_DATE_KEY).distinct()
    )
    fetch = PriceFetch(
        data,
        materialize(result_keys.dropna().join(price_keys, TEAM_DATE_KEY, "left_anti")),
    )
    fetch.write(txn)
    return fetch


def refresh_open_windows(txn: Transaction, data: Dataset) -> PriceFetch:
    """Upsert raw prices for open windows. This is the write step of ``upsert_open_windows``."""
    latest_loads = (
        stage_results(txn.read(RAW_RESULTS), "loaded_on")
        .accepted.groupBy(*TEAM_DATE_KEY)
        .agg(F.max("loaded_on").alias("loaded_on"))
    )
    open_windows = with_event_window(latest_loads).filter(
        "constructor IS NOT NULL AND loaded_on < end_date"
    )
    fetch = PriceFetch(data, materialize(open_windows.select(TEAM_DATE_KEY)))
    fetch.upsert(txn)
    return fetch


def correct_results(txn: Transaction, data: Dataset) -> None:
    """Update the raw results and the change log, as described in ``apply_result_corrections``."""
    feed_results = materialize(data.feed_results)
    old_results = stage_results(txn.read(RAW_RESULTS), "loaded_on").accepted
    new_results = stage_results(feed_results).accepted
    matched_races = materialize(
        old_results.groupBy(*ROUND_KEY)
        .agg(F.max("loaded_on").alias("loaded_on"))
        .join(new_results.select(ROUND_KEY).distinct(), ROUND_KEY, "left_semi")
    )

    def replace_races() -> None:
        stale_results = _join_races(txn.read(RAW_RESULTS), matched_races, "left_semi")
        months = RAW_RESULTS.partitions_of(stale_results)
        retained_results = _join_races(
            txn.read(RAW_RESULTS, months), matched_races, "left_anti"
        )
        corrected_results = _join_races(feed_results, matched_races, "inner").select(
            retained_results.columns
        )
        txn.replace(RAW_RESULTS, retained_results.union(corrected_results), months)

    changes = detect_position_changes(old_results, new_results).join(
        matched_races, ROUND_KEY, "left_semi"
    )
    change_log = changes.withColumn("merged_on", lit(data.as_of))
    run_concurrently(
        data.spark, partial(txn.append, RESULT_CHANGES, change_log), replace_races
    )


def detect_position_changes(
    old_results: DataFrame, new_results: DataFrame
) -> DataFrame:
    """Return the drivers 'added', 'removed' or 'moved' between two sets of staged results."""
    combined_results = old_results.selectExpr(
        *ROUND_KEY, "driver", "position", "false AS is_new"
    ).union(new_results.selectExpr(*ROUND_KEY, "driver", "position", "true AS is_new"))
    comparison_df = (
        combined_results.filter("driver IS NOT NULL")
        .groupBy(*ROUND_KEY, "driver")
        .agg(
            expr("min(position) FILTER (WHERE NOT is_new) AS old_position"),
            expr("min(position) FILTER (WHERE is_new) AS new_position"),
            when(bool_and("is_new"), "added")
            .when(bool_or("is_new"), "moved")
            .otherwise("removed")
            .alias("outcome"),
        )
    )
    return comparison_df.filter(
        "outcome != 'moved' OR NOT old_position <=> new_position"
    )


def _join_races(raw_results: DataFrame, races: DataFrame, how: str) -> DataFrame:
    parsed_keys = {
        "_season": parse_unsigned_int("season"),
        "_round": parse_unsigned_int("round"),
    }
    typed_results = raw_results.withColumns(parsed_keys)
    races = races.withColumnsRenamed({"season": "_season", "round": "_round"})
    return typed_results.join(races, ["series", "_season", "_round"], how).drop(
        "_season", "_round"
    )
