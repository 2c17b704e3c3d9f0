"""Store maintenance: classifying landed payloads, compacting prices and exporting the mart."""

import logging
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, count, lit, lower

from eventimpact.models.histories import compacted
from eventimpact.models.tables import MART, REJECTED_PAYLOADS, STAGED_PRICES
from eventimpact.operators.ordering import with_row_number
from eventimpact.scratch import run_concurrently
from eventimpact.sources.payloads import (
    REQUEST_KEYS,
    get_rejected_payloads,
    validate_payloads,
    current_payloads,
)
from eventimpact.sources.schemas import SOURCE_SCHEMAS
from eventimpact.store import Snapshot, Store, Table

log = logging.getLogger(__name__)

CURRENT_PAYLOADS = Table(
    "current_payloads",
    SOURCE_SCHEMAS["api_payloads"],
    folders_by=("endpoint", "season", "round"),
)
COMPACTION_REPORT = Table(
    "compaction_report", "n_before bigint, n_after bigint, n_removed bigint"
)
MART_EXPORT = Table(
    "mart_export", f"{MART.schema}, row_no bigint", folders_by=("season",)
)

EXPORT_ORDER = ["round", "race_date", "series", "race_name", "constructor", "ticker"]


def classify_and_store_payloads(
    store: Store, payloads: DataFrame, as_of: date
) -> DataFrame:
    """Store current payloads partitioned by endpoint, season and round; quarantine invalid ones.

    Returns a ``verdict`` for every payload; a valid payload is either 'current' or 'superseded'.
    """
    validated_payloads = validate_payloads(payloads, as_of)
    with store.update() as txn:
        run_concurrently(
            store.spark,
            partial(
                txn.replace, CURRENT_PAYLOADS, current_payloads(validated_payloads)
            ),
            partial(
                txn.replace,
                REJECTED_PAYLOADS,
                get_rejected_payloads(validated_payloads),
            ),
        )
    current_verdicts = txn.read(CURRENT_PAYLOADS).selectExpr(
        "payload_id", "'current' AS verdict"
    )
    verdicts = current_verdicts.union(
        txn.read(REJECTED_PAYLOADS).select(current_verdicts.columns)
    )
    payload_keys = payloads.withColumn("endpoint", lower("endpoint")).select(
        "payload_id", *REQUEST_KEYS
    )
    return payload_keys.join(verdicts, "payload_id", "left").fillna(
        "superseded", "verdict"
    )


def compact_prices(store: Store, prices: DataFrame) -> int:
    """Deduplicate the staged prices to one row per bar, and report the number of rows removed."""
    with store.update() as txn:
        rewrite_prices = partial(txn.replace, STAGED_PRICES, compacted(prices))
        n_before, _ = run_concurrently(store.spark, prices.count, rewrite_prices)
        n_after = txn.read(STAGED_PRICES).count()
        counts = {
            "n_before": n_before,
            "n_after": n_after,
            "n_removed": n_before - n_after,
        }
        txn.replace_with_row(COMPACTION_REPORT, counts)
    log.info("compaction removed %d of %d price rows", n_before - n_after, n_before)
    return n_before - n_after


def export_mart(store: Store, mart: DataFrame) -> str:
    """Overwrite the mart export, and return its directory.

    The export is partitioned by season. Reading a partition's files in name order yields its rows
    sorted by round.
    """
    order_by = [asc_nulls_last(name) for name in EXPORT_ORDER]
    numbered_df = with_row_number(mart, ["season"], order_by, "row_no", "bigint")
    sorted_df = numbered_df.repartitionByRange("season", "row_no").sortWithinPartitions(
        "season", "row_no"
    )
    with store.update(keep_order=True) as txn:
        txn.replace(MART_EXPORT, sorted_df, clustered=True)
        (export_dir,) = txn.folders(MART_EXPORT)
    log.info("exported the mart to %s", export_dir)
    return export_dir


def count_rows_by_month(snapshot: Snapshot, *tables: Table) -> DataFrame:
    """Count rows per table and month partition. Rows with an unparseable date have a null month."""
    month_dfs = [
        snapshot.read(table).select(lit(table.name), table.partition())
        for table in tables
    ]
    combined_df = reduce(DataFrame.union, month_dfs).toDF("table_name", "month")
    return combined_df.groupBy(*combined_df.columns).agg(count("*").alias("n_rows"))
