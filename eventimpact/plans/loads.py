"""Full, incremental and per-season loads of the feeds into a store."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from eventimpact.dataset import Dataset
from eventimpact.errors import InvalidArgumentError, StoreMismatchError
from eventimpact.functions.parsing import parse_unsigned_int
from eventimpact.models.progress import filter_new_rounds
from eventimpact.models.requests import get_team_race_dates
from eventimpact.models.staging import to_legacy_prices, to_raw_results
from eventimpact.models.tables import (
    LOADED_RESPONSES,
    LOADED_TABLES,
    RAW_RESULTS,
    REJECTED_PAYLOADS,
    STREAMED_RESULTS,
)
from eventimpact.operators.joins import skew_join
from eventimpact.plans.prices import PriceFetch, finalize_load
from eventimpact.plans.transform import refresh_models
from eventimpact.scratch import run_concurrently, materialize, temporary_scratch
from eventimpact.sources.payloads import (
    get_rejected_payloads,
    get_due_responses,
    explode_results,
)
from eventimpact.store import Transaction, Store, Table

REQUESTED_SEASON_KEYS = ["series", "asked_season"]

LEGACY_RESULTS = Table(
    "raw_race_results",
    "series string, season string, round string, race_name string, date string, driver string, "
    "constructor string, position string",
)
LEGACY_PRICES = Table(
    "raw_ticker_data",
    "ticker string, constructor string, date date, open double, close double, high double, "
    "low double, volume bigint",
)


def run_load(data: Dataset, mode: str) -> DataFrame:
    """Load the feeds into the store as of ``data.as_of``, then refresh staging and the mart.

    * ``full`` rebuilds every table from the feeds alone.
    * ``incremental`` appends the rounds above each season's high-water mark. Existing rows never
      change, and nothing is written when there are no new rounds.
    * ``seasons`` overwrites the seasons that the feed has results for, and keeps all others.

    An interrupted load commits nothing, so a retry neither loses nor duplicates rows.
    Returns the API responses whose results were stored by this run.
    """
    if mode not in LOAD_MODES:
        raise InvalidArgumentError(
            f"mode must be one of {', '.join(LOAD_MODES)}, not {mode!r}"
        )
    with data.store.update() as draft, temporary_scratch():
        require_batch_store(draft)
        fetch = LOAD_MODES[mode](draft, data.with_saved_payloads())
        finalize_load(draft, data, fetch)
    return (
        draft.last_written(LOADED_RESPONSES)
        if fetch
        else draft.read(LOADED_RESPONSES, ())
    )


def import_tables(
    store: Store, tables: Mapping[Table, DataFrame], append: bool = False
) -> None:
    """Import existing raw tables into a store, in overwrite or append mode.

    The staging tables and the mart are refreshed if they already exist.
    """
    with store.update() as draft:
        require_batch_store(draft)
        write = draft.append if append else draft.replace
        run_concurrently(
            store.spark, *[partial(write, *entry) for entry in tables.items()]
        )
        if RAW_RESULTS in tables and not append and draft.has(LOADED_RESPONSES):
            draft.clear(LOADED_RESPONSES)
        refresh_models(draft, create=False)


def load_legacy(data: Dataset) -> Store:
    """Overwrite the two legacy-schema raw tables in a separate store under the dataset's store."""
    store = Store(data.spark, (data.store.root / "legacy").path)
    with store.update() as draft, temporary_scratch():
        results = materialize(data.feed_results)
        fetch = PriceFetch(data, get_team_race_dates(results))
        run_concurrently(
            data.spark,
            partial(draft.replace, LEGACY_RESULTS, results, clustered=True),
            partial(
                draft.replace,
                LEGACY_PRICES,
                to_legacy_prices(fetch.bars),
                clustered=True,
            ),
        )
    return store


def require_batch_store(draft: Transaction) -> None:
    """Raise if a streaming load manages the results, as its next batch would undo any changes."""
    if draft.has(STREAMED_RESULTS):
        raise StoreMismatchError(
            f"a streaming load keeps the results in {draft.root.path}"
        )


def _load_full(draft: Transaction, data: Dataset) -> PriceFetch:
    results = materialize(data.feed_results)
    for table in LOADED_TABLES:
        draft.clear(table)
    return _append_results_and_prices(
        draft, PriceFetch(data, get_team_race_dates(results)), results
    )


def add_new_rounds(draft: Transaction, data: Dataset) -> PriceFetch | None:
    """Append any rounds above each season's high-water mark to the raw tables."""
    new_responses = filter_new_rounds(
        get_due_responses(data.current_payloads, data.as_of), draft.read(RAW_RESULTS)
    )
    new_responses = new_responses.join(
        draft.read(LOADED_RESPONSES).select("payload_id"), "payload_id", "left_anti"
    )
    results = materialize(explode_results(new_responses))
    if results.isEmpty():
        return None
    return _append_results_and_prices(
        draft, PriceFetch(data, get_team_race_dates(results)), results
    )


def _load_seasons(draft: Transaction, data: Dataset) -> PriceFetch:
    results = materialize(data.feed_results)
    seasons = results.select(REQUESTED_SEASON_KEYS).distinct()

    def join_seasons(raw_results: DataFrame, how: str) -> DataFrame:
        typed_results = raw_results.withColumn(
            "asked_season", parse_unsigned_int("season")
        )
        return skew_join(typed_results, seasons, REQUESTED_SEASON_KEYS, how)

    deleted_results = join_seasons(draft.read(RAW_RESULTS), "left_semi")
    fetch, stale_team_dates, months = run_concurrently(
        data.spark,
        lambda: PriceFetch(data, get_team_race_dates(results)),
        lambda: materialize(get_team_race_dates(deleted_results)),
        lambda: RAW_RESULTS.partitions_of(deleted_results),
    )
    retained_results = join_seasons(draft.read(RAW_RESULTS, months), "left_anti")
    retained_responses = draft.read(LOADED_RESPONSES).join(
        seasons, REQUESTED_SEASON_KEYS, "left_anti"
    )
    run_concurrently(
        data.spark,
        partial(draft.replace, RAW_RESULTS, retained_results, months),
        partial(draft.replace, LOADED_RESPONSES, retained_responses),
    )
    return _append_results_and_prices(draft, fetch, results, stale_team_dates)


def _append_results_and_prices(
    draft: Transaction,
    fetch: PriceFetch,
    results: DataFrame,
    stale_team_dates: DataFrame | None = None,
) -> PriceFetch:
    """Append results and their prices, deleting the existing prices for ``stale_team_dates``."""
    rejected_payloads = get_rejected_payloads(fetch.data.payloads)
    newly_rejected = rejected_payloads.join(
        draft.read(REJECTED_PAYLOADS), "payload_id", "left_anti"
    )
    run_concurrently(
        draft.spark,
        partial(fetch.write, draft, stale_team_dates),
        partial(draft.append, RAW_RESULTS, to_raw_results(results, fetch.data.as_of)),
        partial(
            draft.append,
            LOADED_RESPONSES,
            results.select(LOADED_RESPONSES.columns).distinct(),
        ),
        partial(draft.append, REJECTED_PAYLOADS, newly_rejected),
    )
    return fetch


LOAD_MODES = {
    "full": _load_full,
    "incremental": add_new_rounds,
    "seasons": _load_seasons,
}
