"""As-of lookups for the nearest observations before and after an event."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    date_add,
    date_sub,
    datediff,
    lit,
    struct,
    when,
)


def find_nearest_before_and_after(
    df: DataFrame,
    keys: Sequence[str],
    event_col: str,
    date_col: str,
    value: str,
    **extra_aggs: Column
) -> DataFrame:
    """Find the nearest dates strictly before and after each event, with their values.

    Returns ``keys``, which must include ``event_col``, then before_date, before_value, after_date,
    after_value and any ``extra_aggs``. Ties on a date are broken by the highest value. The nearest
    date is selected even if all its values are null. A single aggregation finds both sides, so
    each task shuffles one row per event.
    """
    offset_days = datediff(date_col, event_col)
    sort_key = struct(
        (-F.abs(offset_days)).alias("closeness"), col(value).alias("value")
    )
    nearest = df.groupBy(*keys).agg(
        F.max(when(offset_days < 0, sort_key)).alias("_before"),
        F.max(when(offset_days > 0, sort_key)).alias("_after"),
        *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
    )
    return nearest.select(
        *keys,
        date_add(event_col, "_before.closeness").alias("before_date"),
        col("_before.value").alias("before_value"),
        date_sub(event_col, "_after.closeness").alias("after_date"),
        col("_after.value").alias("after_value"),
        *extra_aggs,
    )


def with_previous_event(
    df: DataFrame, events: DataFrame, keys: Sequence[str], date_col: str, event_col: str
) -> DataFrame:
    """Add ``event_col``, the latest event date for each row's keys strictly before ``date_col``.

    ``df`` must have one row per key and date, so partition size is bounded by the number of days.
    """
    event_markers = events.select(
        *keys, event_col, col(event_col).alias(date_col)
    ).distinct()
    timeline = df.withColumn("_is_row", lit(True)).unionByName(
        event_markers, allowMissingColumns=True
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, asc_nulls_last("_is_row"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(event_col, F.max(event_col).over(running_window))
        .filter("_is_row")
        .drop("_is_row")
    )
