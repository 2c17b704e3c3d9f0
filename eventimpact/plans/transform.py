"""Transformations that build the staging tables and the mart from raw tables."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from eventimpact.models.keys import TEAM_DATE_KEY
from eventimpact.models.mart import build_mart
from eventimpact.models.staging import stage_prices, stage_results
from eventimpact.models.tables import (
    MART,
    RAW_PRICES,
    RAW_RESULTS,
    REJECTED_PRICES,
    REJECTED_RESULTS,
    STAGED_PRICES,
    STAGED_RESULTS,
)
from eventimpact.operators.joins import skew_join
from eventimpact.operators.validation import ValidationResult
from eventimpact.scratch import run_concurrently, materialize
from eventimpact.store import NULL_PARTITION, Transaction, Store, Table

# Maps each raw table to its staging table and its quarantine table.
STAGING_TABLES_BY_RAW = {
    RAW_RESULTS: (STAGED_RESULTS, REJECTED_RESULTS),
    RAW_PRICES: (STAGED_PRICES, REJECTED_PRICES),
}


def stage_table(
    store: Store, raw: Table, checked: ValidationResult, strict: bool = False
) -> None:
    """Overwrite a staging table and its quarantine table. Strict mode fails on any rejected row."""
    with store.update() as draft:
        _write_staging(draft, raw, checked, strict)


def transform(
    store: Store, raw_results: DataFrame, raw_prices: DataFrame, strict: bool = False
) -> None:
    """Overwrite both staging tables and their quarantine tables, then rebuild the mart."""
    with store.update() as draft:
        run_concurrently(
            store.spark,
            partial(
                _write_staging, draft, RAW_RESULTS, stage_results(raw_results), strict
            ),
            partial(
                _write_staging, draft, RAW_PRICES, stage_prices(raw_prices), strict
            ),
        )
        _rebuild_mart(draft, None)


def refresh_models(
    draft: Transaction, strict: bool = False, create: bool = True
) -> None:
    """Stage the raw rows written in this transaction, and update the mart incrementally.

    If ``create`` is set, any derived table that doesn't exist yet is built in full.
    """
    run_concurrently(
        draft.spark,
        partial(_refresh_staging, draft, RAW_RESULTS, strict, create),
        partial(_refresh_staging, draft, RAW_PRICES, strict, create),
    )
    months = draft.changed(STAGED_RESULTS) | draft.changed(STAGED_PRICES)
    if draft.has(MART) and months:
        _update_mart(draft, months)
    elif create and not draft.has(MART):
        _rebuild_mart(draft, None)


def _refresh_staging(
    draft: Transaction, raw: Table, strict: bool, create: bool
) -> None:
    staging_table, _ = STAGING_TABLES_BY_RAW[raw]
    if draft.has(staging_table) and not draft.is_new(raw):
        read = draft.read_new
        months = draft.replaced(raw)
        needs_refresh = draft.changed(raw)
    else:
        read = draft.read
        months = None
        needs_refresh = create or draft.has(staging_table)
    if not needs_refresh:
        return
    if raw is RAW_RESULTS:
        checked = stage_results(read(raw))
    else:
        # Prices are rejected only for an unparseable race date, so all rejected rows are in the
        # null partition.
        undated_prices = read(raw, [NULL_PARTITION])
        checked = ValidationResult(
            stage_prices(read(raw)).accepted, stage_prices(undated_prices).rejected
        )
    # Each stored raw file holds a single month, so staging needs no shuffle.
    _write_staging(draft, raw, checked, strict, months, clustered=True)


def _write_staging(
    draft: Transaction,
    raw: Table,
    checked: ValidationResult,
    strict: bool,
    months: Collection[str] | None = None,
    clustered: bool = False,
) -> None:
    staging_table, quarantine_table = STAGING_TABLES_BY_RAW[raw]
    if strict:
        checked.require_clean(raw.name)
    run_concurrently(
        draft.spark,
        partial(draft.replace, staging_table, checked.accepted, months, clustered),
        partial(draft.replace, quarantine_table, checked.rejected, months),
    )


def _rebuild_mart(draft: Transaction, months: Collection[str] | None) -> None:
    mart = build_mart(
        draft.read(STAGED_RESULTS, months), draft.read(STAGED_PRICES, months)
    )
    draft.replace(MART, mart, months)


def _update_mart(draft: Transaction, months: set[str]) -> None:
    """Rebuild new or overwritten months, and upsert the affected races in append-only months."""
    overwritten_months = draft.replaced(STAGED_RESULTS) | draft.replaced(STAGED_PRICES)
    appended_months = {
        month for month in months - overwritten_months if draft.folders(MART, [month])
    }
    if months - appended_months:
        _rebuild_mart(draft, months - appended_months)
    if appended_months:
        staging_tables = STAGED_RESULTS, STAGED_PRICES
        result_keys, price_keys = (
            draft.read_new(table, appended_months).select(TEAM_DATE_KEY)
            for table in staging_tables
        )
        changed_keys = materialize(result_keys.union(price_keys).distinct())
        mart_inputs = [
            skew_join(
                draft.read(t, appended_months), changed_keys, TEAM_DATE_KEY, "left_semi"
            )
            for t in staging_tables
        ]
        draft.upsert(MART, build_mart(*mart_inputs), changed_keys)
