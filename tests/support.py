"""Helpers for comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from eventimpact.catalog import build_standalone_sql
from eventimpact.sources.schemas import SOURCE_SCHEMAS
from eventimpact.store import Transaction


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_before_publishing():
    """Inject a failure into `Transaction.publish` and expect the enclosed job to raise it.

    The job fails after all its writes complete, leaving uncommitted files behind.
    """
    with mock.patch.object(
        Transaction, "publish", side_effect=RuntimeError("power cut")
    ):
        with pytest.raises(Exception, match="power cut"):
            yield


@contextmanager
def measured(spark):
    """Sum shuffle write records and peak execution memory over the stages run in the block.

    The yielded Counter is only populated once the block exits.
    """
    context = spark.sparkContext._jsc.sc()
    status_store = context.statusStore()
    default_args = [
        getattr(status_store, f"stageList$default${n}")() for n in range(2, 6)
    ]

    def iter_stages_newest_first():
        context.listenerBus().waitUntilEmpty()
        stages = status_store.stageList(None, *default_args).iterator()
        while stages.hasNext():
            yield stages.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages_newest_first()), -1)
    metrics = Counter()
    yield metrics
    for stage in iter_stages_newest_first():
        if stage.stageId() <= last_stage_id:
            break
        metrics.update(
            shuffled=stage.shuffleWriteRecords(), memory=stage.peakExecutionMemory()
        )


def run_reference_sql(name: str, data_dir) -> pa.Table:
    """Run a named SQL definition against the input tables in DuckDB and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SOURCE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return connection.sql(build_standalone_sql(name)).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, in a sort order that is robust to floating-point error."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    float_mask = [pa.types.is_floating(column.type) for column in table.columns]

    def sort_key(row):
        non_float_key = [
            (v is None, v) for v, is_float in zip(row, float_mask) if not is_float
        ]
        return non_float_key, [
            repr(v and round(v, 6)) for v, is_float in zip(row, float_mask) if is_float
        ]

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_rows(actual: DataFrame, expected: list[tuple]) -> None:
    """Assert that the DataFrame has the expected rows, ignoring order and floating-point error."""
    actual = actual.toArrow()
    expected_records = [
        dict(zip(actual.schema.names, row, strict=True)) for row in expected
    ]
    assert_same_table(actual, pa.Table.from_pylist(expected_records, actual.schema))


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=2e-9)
    return found == wanted
