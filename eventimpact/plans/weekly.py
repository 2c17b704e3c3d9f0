"""Weekly job that loads, corrects and repairs the store, and logs the resulting mart changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from eventimpact.dataset import Dataset
from eventimpact.models.keys import MART_KEY
from eventimpact.models.mart import build_mart
from eventimpact.models.staging import stage_prices, stage_results
from eventimpact.models.tables import MART, RAW_PRICES, RAW_RESULTS
from eventimpact.plans import repairs
from eventimpact.plans.loads import add_new_rounds, require_batch_store
from eventimpact.plans.prices import finalize_load
from eventimpact.scratch import temporary_scratch
from eventimpact.store import Snapshot, Table

MART_CHANGES = Table(
    "mart_changes",
    "series string, season int, round int, race_name string, race_date date, constructor string, "
    "ticker string, outcome string, old_position int, new_position int, old_change_pct double, "
    "new_change_pct double, version int",
)


def update_store(data: Dataset) -> DataFrame:
    """Append new rounds, merge corrected results, backfill prices, then refresh open windows.

    Staging and the mart are refreshed once, at the end, and committed atomically with the mart
    change log, so an interrupted run changes neither. Returns the change log rows written by this
    run.
    """
    with data.store.update() as txn, temporary_scratch():
        require_batch_store(txn)
        feeds = data.with_saved_payloads()
        incremental_fetch = add_new_rounds(txn, feeds)
        repairs.correct_results(txn, feeds)
        backfill_fetch = repairs.backfill_missing_prices(txn, feeds)
        refresh_fetch = repairs.refresh_open_windows(txn, feeds)
        finalize_load(txn, data, incremental_fetch, backfill_fetch, refresh_fetch)

        months = txn.changed(RAW_RESULTS) | txn.changed(RAW_PRICES)
        old_mart = _build_mart_from_raw(data.store.snapshot(txn.version), months)
        changes = mart_changes(old_mart, txn.read(MART, months))
        txn.append(MART_CHANGES, changes.withColumn("version", lit(txn.version + 1)))
    return txn.last_written(MART_CHANGES).drop("version")


def mart_changes(old_mart: DataFrame, new_mart: DataFrame) -> DataFrame:
    """Return the mart keys that were 'inserted', 'deleted' or 'updated'.

    A key counts as updated when its best position or either closing price changed.
    """

    def select_diff_columns(mart: DataFrame, side: str) -> DataFrame:
        # Struct equality is null-safe for the struct's fields.
        return mart.select(
            struct(*MART_KEY).alias("key"),
            struct("best_position", "before_close", "after_close").alias(side),
            col("price_change_pct").alias(f"{side}_change_pct"),
        )

    joined_df = select_diff_columns(old_mart, "old").join(
        select_diff_columns(new_mart, "new"), "key", "full"
    )
    return joined_df.filter("NOT old <=> new").selectExpr(
        "key.*",
        "if(old IS NULL, 'inserted', if(new IS NULL, 'deleted', 'updated')) AS outcome",
        "old.best_position AS old_position",
        "new.best_position AS new_position",
        "old_change_pct",
        "new_change_pct",
    )


def _build_mart_from_raw(snapshot: Snapshot, months: set[str]) -> DataFrame:
    if snapshot.has(MART):
        return snapshot.read(MART, months)
    results = stage_results(snapshot.read(RAW_RESULTS, months)).accepted
    return build_mart(results, stage_prices(snapshot.read(RAW_PRICES, months)).accepted)
