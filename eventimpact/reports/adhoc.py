"""Ad hoc SQL over the raw, staging and mart tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from eventimpact.dataset import Dataset
from eventimpact.models.tables import (
    MART,
    RAW_PRICES,
    RAW_RESULTS,
    STAGED_PRICES,
    STAGED_RESULTS,
)
from eventimpact.streaming.stored import list_readable_tables


def register_views(dataset: Dataset) -> None:
    """Register the five model tables and all other readable stored tables as temporary views."""
    views = {
        RAW_RESULTS.name: dataset.raw_results,
        RAW_PRICES.name: dataset.raw_prices,
        STAGED_RESULTS.name: dataset.results,
        STAGED_PRICES.name: dataset.prices,
        MART.name: dataset.mart,
    }
    for table in list_readable_tables(dataset.snapshot) if dataset.snapshot else []:
        if table.name not in views:
            views[table.name] = dataset.snapshot.read(table)
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def run_sql(
    dataset: Dataset, statement: str, params: Mapping[str, object] | None = None
) -> DataFrame:
    """Run parameterized SQL, binding ``params`` to ``:name`` markers as literals, never as SQL."""
    register_views(dataset)
    return dataset.spark.sql(statement, args=dict(params or {}))
