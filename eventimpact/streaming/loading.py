"""Incremental loading of API responses that keeps the store equivalent to a full load."""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit

from eventimpact.dataset import Dataset
from eventimpact.errors import StoreMismatchError
from eventimpact.functions.parsing import parse_iso_date
from eventimpact.models.keys import SEASON_KEY, TEAM_DATE_KEY
from eventimpact.models.staging import to_raw_results
from eventimpact.models.tables import RAW_RESULTS, REJECTED_PAYLOADS, STREAMED_RESULTS
from eventimpact.plans.prices import PriceFetch, finalize_load
from eventimpact.scratch import run_concurrently, materialize
from eventimpact.sources.payloads import (
    REQUEST_KEYS,
    get_rejected_payloads,
    validate_payloads,
    get_due_responses,
    newest_answers,
    explode_results,
)
from eventimpact.store import Transaction, Table
from eventimpact.streaming.merging import read_merged_rows

# The latest valid response per request. Results are buffered here until their calendar arrives.
STREAMED_RESPONSES = Table(
    "stream_answers",
    "payload_id bigint, series string, endpoint string, season int, round int, "
    "fetched_at timestamp, entries array<string>",
    lambda: col("season"),
    key=tuple(REQUEST_KEYS),
    merge=newest_answers,
)
# Every race date seen in each season's results, used to prune month partitions when reading them.
RESULT_DATES = Table(
    "stream_result_dates",
    "series string, season int, date string",
    lambda: col("season"),
    key=(*SEASON_KEY, "date"),
    merge=lambda df: df.distinct(),
)


def load_responses(txn: Transaction, payloads: DataFrame, dataset: Dataset) -> None:
    """Apply a batch of API responses to the raw tables, the staging tables and the mart.

    A response's rows are inserted when it is current and its round is due, and deleted when either
    no longer holds. Prices are refetched only for the teams and dates of those rows. New rows are
    appended; only month partitions with deleted rows are rewritten.
    """
    if txn.folders(RAW_RESULTS) and not txn.has(STREAMED_RESULTS):
        raise StoreMismatchError(
            f"{txn.root.path} was filled by batch loads; use a new store"
        )
    validated = materialize(validate_payloads(payloads, dataset.as_of))
    accepted = validated.filter(
        "verdict IS NULL AND endpoint != 'constructors'"
    ).select(STREAMED_RESPONSES.columns)
    run_concurrently(
        txn.spark,
        partial(txn.append, REJECTED_PAYLOADS, get_rejected_payloads(validated)),
        partial(txn.append, STREAMED_RESPONSES, newest_answers(accepted)),
    )
    changes = materialize(
        _compute_result_changes(txn, accepted.select(SEASON_KEY).distinct(), dataset)
    )
    months = RAW_RESULTS.partitions_of(changes)
    if not months:
        return
    added = changes.filter("added").drop("added")
    removed = changes.filter("NOT added")

    def get_updated_results(partitions: Collection[str]) -> DataFrame:
        retained = txn.read(STREAMED_RESULTS, partitions).join(
            removed, "payload_id", "left_anti"
        )
        return retained.unionByName(added)

    pairs = _get_affected_pairs(
        changes, txn.read(STREAMED_RESULTS, months), get_updated_results(months)
    )

    def replace_prices() -> PriceFetch:
        affected_pairs = materialize(pairs)
        fetch = PriceFetch(
            dataset, affected_pairs.filter("after").select(TEAM_DATE_KEY)
        )
        fetch.write(txn, retired=affected_pairs.filter("before").select(TEAM_DATE_KEY))
        return fetch

    months_to_rewrite = RAW_RESULTS.partitions_of(removed)
    results = get_updated_results(months_to_rewrite)
    dates = added.selectExpr("series", "asked_season AS season", "date").distinct()
    fetch, *_ = run_concurrently(
        txn.spark,
        replace_prices,
        partial(txn.replace, STREAMED_RESULTS, results, months_to_rewrite),
        partial(txn.replace, RAW_RESULTS, results, months_to_rewrite),
        partial(txn.append, RESULT_DATES, dates),
    )
    finalize_load(txn, dataset, fetch)


def _compute_result_changes(
    txn: Transaction, seasons: DataFrame, dataset: Dataset
) -> DataFrame:
    """Return the result rows of ``seasons`` to insert (``added`` is true) or delete (false)."""
    due_responses, months = run_concurrently(
        txn.spark,
        lambda: get_due_responses(
            read_merged_rows(txn, STREAMED_RESPONSES, seasons), dataset.as_of
        ),
        lambda: RAW_RESULTS.partitions_of(read_merged_rows(txn, RESULT_DATES, seasons)),
    )
    season_keys = seasons.withColumnRenamed("season", "asked_season")
    existing = txn.read(STREAMED_RESULTS, months).join(
        season_keys, season_keys.columns, "left_semi"
    )
    new_responses = due_responses.join(
        existing.select("payload_id").distinct(), "payload_id", "left_anti"
    )
    added = to_raw_results(explode_results(new_responses), dataset.as_of).select(
        STREAMED_RESULTS.columns
    )
    removed = existing.join(due_responses, "payload_id", "left_anti")
    inserts = added.withColumn("added", lit(True))
    return inserts.unionByName(removed.withColumn("added", lit(False)))


def _get_affected_pairs(
    changes: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return the changed (team, date) pairs, flagged by presence in ``before`` and ``after``."""
    sides = {"changed": changes, "before": before, "after": after}
    key_cols = "constructor", parse_iso_date("date").alias("race_date")
    tagged_dfs = [
        df.select(*key_cols, lit(side).alias("side")) for side, df in sides.items()
    ]
    presence_flags = [bool_or(col("side") == side).alias(side) for side in sides]
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(*TEAM_DATE_KEY)
        .agg(*presence_flags)
        .filter("changed")
    )
