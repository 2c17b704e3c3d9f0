"""Exact medians for groups of any size.

Spark's ``median`` holds a group's distinct values in one task. Clamping values to a range that
contains the middle values preserves the median while reducing cardinality. For each large group,
the range is narrowed with a quantile sketch until the values within it fit in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    median,
    percentile_approx,
    try_divide,
    when,
)

from eventimpact.operators.joins import HotKeys
from eventimpact.scratch import materialize
from eventimpact.settings import get_rows_per_task

# Each pass reads this many evenly spaced quantiles from a sketch with ten times the resolution.
QUANTILE_STEPS = 1_000
SKETCH_ACCURACY = 10 * QUANTILE_STEPS


def median_by(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute the exact median of non-null ``value_col`` per group, plus any ``extra_aggs``.

    Each narrowing pass leaves about 1/200 of a group's values in range. Small groups need no passes.
    """
    rows_per_task = get_rows_per_task(df.sparkSession)
    group_sizes = df.groupBy(*keys).agg(count(value_col).alias("_left"))
    if group_sizes.filter(col("_left") > rows_per_task).isEmpty():
        return df.groupBy(*keys).agg(median(value_col).alias(output_col), *extra_aggs)

    hot_keys = HotKeys(df, keys)
    initial_bounds = df.groupBy(*keys).agg(
        F.min(value_col).alias("_low"),
        F.max(value_col).alias("_high"),
        count(value_col).alias("_left"),
    )
    bounds = materialize(initial_bounds.filter(col("_left") > rows_per_task))
    while not bounds.filter(col("_left") > rows_per_task).isEmpty():
        bounds = materialize(
            _narrow_median_bounds(hot_keys.join(df, bounds), keys, col(value_col))
        )
    # ``least`` and ``greatest`` skip nulls, so groups without bounds pass through unchanged.
    clamped = when(
        col(value_col).isNotNull(), least(greatest(value_col, "_low"), "_high")
    )
    grouped = hot_keys.join(df, bounds, "left").groupBy(*keys)
    return grouped.agg(median(clamped).alias(output_col), *extra_aggs)


def _narrow_median_bounds(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Return tighter bounds per group, and the maximum number of values strictly between them."""
    in_range_value = when((value > col("_low")) & (value < col("_high")), value)
    probabilities = expr(
        f"array({', '.join(f'{step / QUANTILE_STEPS}D' for step in range(QUANTILE_STEPS + 1))})"
    )
    sketches = df.groupBy(*keys, "_low", "_high").agg(
        (count(value) / 2 - count_if(value <= col("_low"))).alias("_middle"),
        count(in_range_value).alias("_inside"),
        percentile_approx(in_range_value, probabilities, SKETCH_ACCURACY).alias(
            "_cuts"
        ),
    )

    def to_quantile_index(rank: Column) -> Column:
        return try_divide(rank * QUANTILE_STEPS, col("_inside"))

    # Widen by one step to cover the sketch's error. An out-of-range index keeps the previous bound.
    low_index = least(
        floor(to_quantile_index(col("_middle") - 1)) - 1, lit(QUANTILE_STEPS)
    )
    high_index = greatest(ceil(to_quantile_index(col("_middle") + 1)) + 1, lit(0))
    low = when(low_index >= 0, get("_cuts", low_index.try_cast("int")))
    high = when(high_index <= QUANTILE_STEPS, get("_cuts", high_index.try_cast("int")))
    is_narrowed = low.isNotNull() | high.isNotNull()
    max_remaining = least(
        col("_inside") - 1, ceil(col("_inside") * 5 / QUANTILE_STEPS) + 2
    )
    return sketches.select(
        *keys,
        coalesce(low, col("_low")).alias("_low"),
        coalesce(high, col("_high")).alias("_high"),
        when(is_narrowed, max_remaining).otherwise(0).alias("_left"),
    )
