"""Aggregates composed of built-ins that support partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    lit,
    nanvl,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group has at least two distinct values.

    Compares min and max because rounding error can give a constant column a nonzero variance.
    """
    return F.min(value) < F.max(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Compute the Pearson correlation of two non-null columns.

    Returns null instead of raising if either column is constant.
    """
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), stddev_product),
    )


def positive_fraction(col_name: str) -> Column:
    """Return the fraction of non-null values greater than 0."""
    return avg((col(col_name) > 0).cast("double"))


def deterministic_sum(value: Column) -> Column:
    """Compute a sum that is bitwise identical regardless of row order.

    Integer and fractional parts are summed as exact decimals. Only the high-order part, a multiple
    of 2 ** 93 (about 1e28), is summed as a double, which is also exact up to a total of 2 ** 146.
    """
    low_part, fraction = value % 2.0**93, value % 1
    integer_sum = F.sum((low_part - fraction).try_cast("decimal(28, 0)")).cast("double")
    fraction_sum = F.sum(fraction.try_cast("decimal(28, 17)")).cast("double")
    return F.sum(value - nanvl(low_part, lit(0.0))) + zeroifnull(
        integer_sum + fraction_sum
    )


def deterministic_mean(value: Column) -> Column:
    return try_divide(deterministic_sum(value), count(value))
