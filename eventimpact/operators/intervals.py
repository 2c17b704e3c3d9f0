"""Group overlapping or nearby intervals for merging (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if


def with_run_number(
    intervals: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    max_gap: int,
    output_col: str,
) -> DataFrame:
    """Number each key's runs of intervals. A gap larger than ``max_gap`` starts a new run.

    A key's intervals are sorted in a single task, so pre-aggregate them to one per unit of time.
    """
    window = Window.partitionBy(*keys).orderBy(start)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(output_col, start - previous_max_end > max_gap)
    return flagged.withColumn(output_col, count_if(output_col).over(window))
