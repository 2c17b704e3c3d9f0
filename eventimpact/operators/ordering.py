"""Skew-resistant ranking, running aggregates and nearest-neighbour joins.

A window function sorts each group in a single task. These operators instead range-partition the
rows evenly, apply the window within each partition, and combine the result with one aggregate
carried over from the other partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from eventimpact.operators.joins import null_safe_join
from eventimpact.scratch import materialize

RANGE_PARTITION_COL = "_slice"

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int, output_col: str
) -> DataFrame:
    """Return the top ``n`` rows per group, numbered. Spark limits groups before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group, with all of its columns."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value`` per group, including the current row."""
    return _with_running_aggregate(
        df, keys, order_by, value, output_col, F.sum, lambda acc, x: zeroifnull(acc) + x
    )


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative maximum of non-null ``value`` per group, including the current row."""
    return _with_running_aggregate(
        df, keys, order_by, value, output_col, F.max, greatest
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    dtype: str = "int",
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must not produce ties."""
    numbered_df = with_running_total(df, keys, order_by, lit(1), output_col)
    return numbered_df.withColumn(output_col, col(output_col).cast(dtype))


def compute_mean_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the ascending rank of each distinct value per group, averaged over ties."""
    value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("_ties"))
    ranked_df = with_running_total(
        value_counts, keys, [value_col], col("_ties"), "_last"
    )
    return ranked_df.select(
        *keys, value_col, expr("_last - (_ties - 1) / 2").alias(output_col)
    )


def nearest_join(
    df: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Join each row to the candidate with the same keys and the nearest integer ``value_col``.

    The candidate's other columns are returned in the struct ``output_col``; ties resolve to the
    smallest struct. Unmatched rows are dropped. Both sides are sorted together, so each row is
    compared only with its two neighbouring candidates.
    """
    details = struct(
        *[column for column in candidates.columns if column not in (*keys, value_col)]
    )
    unique_candidates = candidates.groupBy(*keys, value_col).agg(
        F.min(struct(col(value_col).alias("at"), details.alias("details"))).alias(
            "_offer"
        )
    )
    combined_df = df.unionByName(unique_candidates, allowMissingColumns=True)
    # Salt with a hash to spread equal values across partitions. An exact match may then sort
    # either before or after the row.
    order_by = [col(value_col), xxhash64(*combined_df.columns)]
    reverse_order_by = [column.desc() for column in order_by]
    partitioned_df = _with_range_partition_id(combined_df, keys, order_by)
    offsets_df = partitioned_df.groupBy(*keys, RANGE_PARTITION_COL).agg(
        F.max(F.max("_offer"))
        .over(_preceding_partitions_window(keys, asc(RANGE_PARTITION_COL)))
        .alias("_below"),
        F.min(F.min("_offer"))
        .over(_preceding_partitions_window(keys, desc(RANGE_PARTITION_COL)))
        .alias("_above"),
    )
    offsets_df = offsets_df.filter("_below IS NOT NULL OR _above IS NOT NULL")
    neighbours_df = _join_partition_offsets(
        partitioned_df, offsets_df, keys
    ).withColumns(
        {
            "_below": greatest(
                "_below",
                F.max("_offer").over(
                    _cumulative_window([*keys, RANGE_PARTITION_COL], order_by)
                ),
            ),
            "_above": least(
                "_above",
                F.min("_offer").over(
                    _cumulative_window([*keys, RANGE_PARTITION_COL], reverse_order_by)
                ),
            ),
        }
    )

    def score_neighbour(neighbour_col: str) -> Column:
        distance = F.abs(
            col(f"{neighbour_col}.at").cast("decimal(20, 0)") - col(value_col)
        )
        scored = struct(
            distance.alias("distance"), col(f"{neighbour_col}.details").alias("details")
        )
        return when(col(neighbour_col).isNotNull(), scored)

    nearest = least(score_neighbour("_below"), score_neighbour("_above"))["details"]
    matched_df = neighbours_df.filter("_offer IS NULL").select(
        *df.columns, nearest.alias(output_col)
    )
    return matched_df.filter(col(output_col).isNotNull())


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    partitioned_df = _with_range_partition_id(df, keys, order_by)
    preceding_agg = aggregate(aggregate(value)).over(
        _preceding_partitions_window(keys, asc(RANGE_PARTITION_COL))
    )
    offsets_df = (
        partitioned_df.groupBy(*keys, RANGE_PARTITION_COL)
        .agg(preceding_agg.alias("_earlier"))
        .dropna(subset="_earlier")
    )
    running_agg = combine(
        col("_earlier"),
        aggregate(value).over(
            _cumulative_window([*keys, RANGE_PARTITION_COL], order_by)
        ),
    )
    return _join_partition_offsets(partitioned_df, offsets_df, keys).select(
        *df.columns, running_agg.alias(output_col)
    )


def _with_range_partition_id(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add each row's range partition ID, materializing to keep the sampled boundaries stable."""
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return materialize(
        partitioned_df.withColumn(RANGE_PARTITION_COL, spark_partition_id())
    )


def _preceding_partitions_window(keys: Sequence[str], order_by: Column) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _cumulative_window(keys: Sequence[str], order_by: SortOrder) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _join_partition_offsets(
    partitioned_df: DataFrame, offsets_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast-join the offsets onto their range partitions.

    Only a partition's first and last groups can cross its boundaries, so there are at most two
    offset rows per partition.
    """
    return null_safe_join(
        partitioned_df, broadcast(offsets_df), [*keys, RANGE_PARTITION_COL], "left"
    )
