"""Named jobs that write to a store and return the stored output.

Jobs that modify raw tables first copy any that the store lacks from the data directory, so the
input files are never modified.
"""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from eventimpact.dataset import Dataset
from eventimpact.errors import MissingTableError
from eventimpact.models.staging import stage_prices, stage_results
from eventimpact.models.tables import (
    MART,
    RAW_PRICES,
    RAW_RESULTS,
    STAGED_PRICES,
    STAGED_RESULTS,
)
from eventimpact.plans import loads, repairs, upkeep
from eventimpact.plans.restatement import restate_sponsorships
from eventimpact.plans.transform import stage_table, transform
from eventimpact.plans.weekly import update_store
from eventimpact.reports.summaries import summarize_by_season
from eventimpact.store import Table


def full_reload(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rebuild the raw tables, the staging tables and the mart from the feeds alone."""
    data = Dataset(spark, data_dir, **options)
    loads.run_load(data, "full")
    return data.store.read(MART)


def incremental_load(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Append the newly completed rounds and their prices, and return the updated mart."""
    data = _with_raw_tables(
        Dataset(spark, data_dir, **options), RAW_RESULTS, RAW_PRICES
    )
    loads.run_load(data, "incremental")
    return data.store.read(MART)


def reload_season(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Overwrite the seasons that the feed has results for, and summarize the mart by season."""
    data = _with_raw_tables(
        Dataset(spark, data_dir, **options), RAW_RESULTS, RAW_PRICES
    )
    reloaded_seasons = loads.run_load(data, "seasons").selectExpr(
        "series", "asked_season AS season"
    )
    return summarize_by_season(data.store.read(MART), reloaded_seasons)


def resume_stopped_load(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Backfill prices for races that have results but no prices, and return the new bars."""
    data = _with_raw_tables(
        Dataset(spark, data_dir, **options), RAW_RESULTS, RAW_PRICES
    )
    return repairs.fill_price_gaps(data)


def refresh_open_windows(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Upsert prices for races that were loaded before their event window closed."""
    data = _with_raw_tables(
        Dataset(spark, data_dir, **options), RAW_RESULTS, RAW_PRICES
    )
    return repairs.upsert_open_windows(data)


def merge_result_corrections(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Merge penalties and other late-arriving corrections into the stored results, and log them."""
    data = _with_raw_tables(Dataset(spark, data_dir, **options), RAW_RESULTS)
    return repairs.apply_result_corrections(data)


def weekly_store_update(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load, correct and repair the store in one run, and log the changed mart rows."""
    data = _with_raw_tables(
        Dataset(spark, data_dir, **options), RAW_RESULTS, RAW_PRICES
    )
    return update_store(data)


def restate_sponsor_changes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Add and remove price histories for stored races to reflect edits to the sponsor list."""
    data = _with_raw_tables(
        Dataset(spark, data_dir, **options), RAW_RESULTS, RAW_PRICES
    )
    return restate_sponsorships(data)


def legacy_load(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load raw tables with the legacy schema, whose prices have no race or currency columns."""
    return loads.load_legacy(Dataset(spark, data_dir, **options)).read(
        loads.LEGACY_PRICES
    )


def stg_race_results(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Stage the raw results with typed columns, and quarantine rows that cannot be parsed."""
    data = Dataset(spark, data_dir, **options)
    stage_table(data.store, RAW_RESULTS, stage_results(data.raw_results), data.strict)
    return data.store.read(STAGED_RESULTS)


def stg_ticker_data(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Stage the raw prices with parsed dates and finite values, and quarantine invalid rows."""
    data = Dataset(spark, data_dir, **options)
    stage_table(data.store, RAW_PRICES, stage_prices(data.raw_prices), data.strict)
    return data.store.read(STAGED_PRICES)


def ticker_variation(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Stage the raw tables and build the mart of price changes per sponsor and race."""
    data = Dataset(spark, data_dir, **options)
    transform(data.store, data.raw_results, data.raw_prices, data.strict)
    return data.store.read(MART)


def select_payloads(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Validate the landed API payloads, storing current ones and quarantining invalid ones."""
    data = Dataset(spark, data_dir, **options)
    return upkeep.classify_and_store_payloads(
        data.store, data.source("api_payloads"), data.as_of
    )


def compact_ticker_data(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rewrite the staged prices, removing duplicates left by repeated loads."""
    data = Dataset(spark, data_dir, **options)
    upkeep.compact_prices(data.store, data.prices)
    return data.store.read(STAGED_PRICES)


def mart_by_round(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Export the mart partitioned by season, with rows numbered and sorted by round."""
    data = Dataset(spark, data_dir, **options)
    upkeep.export_mart(data.store, data.mart)
    return data.store.read(upkeep.MART_EXPORT)


def sink_overwrite(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Overwrite the store's raw tables from ``data_dir``, and count their rows by month."""
    return _import_raw_tables(Dataset(spark, data_dir, **options), append=False)


def sink_append(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Append the raw tables in ``data_dir`` (e.g. an archive), and count stored rows by month."""
    return _import_raw_tables(Dataset(spark, data_dir, **options), append=True)


def sink_materialize(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Materialize both staging tables and the mart, and count their rows by month."""
    data = Dataset(spark, data_dir, **options)
    transform(data.store, data.raw_results, data.raw_prices, data.strict)
    return upkeep.count_rows_by_month(
        data.store.snapshot(), STAGED_RESULTS, STAGED_PRICES, MART
    )


def _import_raw_tables(data: Dataset, append: bool) -> DataFrame:
    tables = {table: data.source(table.name) for table in (RAW_RESULTS, RAW_PRICES)}
    loads.import_tables(data.store, tables, append)
    return upkeep.count_rows_by_month(data.store.snapshot(), *tables)


def _with_raw_tables(data: Dataset, *tables: Table) -> Dataset:
    snapshot = data.store.snapshot()
    tables_to_import = {}
    for table in tables:
        # A table missing from both the store and the data directory is treated as empty.
        with suppress(MissingTableError):
            if not snapshot.has(table):
                tables_to_import[table] = data.source(table.name)
    if tables_to_import:
        loads.import_tables(data.store, tables_to_import)
    return data
