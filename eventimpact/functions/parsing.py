"""Strict parsing of raw strings. A plain cast would also accept '+7', '2025-6-8' or '2025'."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, expr, when

NUMBER_PATTERN = r"\A *[0-9]{1,9} *\z"


def parse_unsigned_int(col_name: str) -> Column:
    """Parse one to nine ASCII digits as an int, ignoring surrounding spaces; null if invalid."""
    text = col(col_name)
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("int"))


def parse_iso_date(col_name: str) -> Column:
    """Parse a yyyy-MM-dd string as a date, ignoring surrounding spaces; null if invalid."""
    # Avoid a regex because this runs on every price row. Once the length, dashes and last digit
    # are validated, the cast accepts only digits in the remaining positions.
    trimmed = f"trim({col_name})"
    has_iso_format = (
        f"octet_length({trimmed}) = 10 AND substring({trimmed}, 5, 1) = '-' "
        f"AND substring({trimmed}, 8, 1) = '-' AND substring({trimmed}, 10, 1) BETWEEN '0' AND '9' "
        f"AND {trimmed} > '0001'"
    )
    return expr(f"if({has_iso_format}, try_cast({col_name} AS date), NULL)")


def prevent_filter_pushdown(value: Column) -> Column:
    """Return ``value`` unchanged, blocking pushdown so downstream filters don't each reparse it."""
    return explode(array(value))
