"""Row validation, quarantining and duplicate key checks."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    count,
    expr,
    struct,
    to_json,
    when,
)

from eventimpact.errors import RejectedRowsError

MAX_ERROR_SAMPLES = 20


class ValidationResult(NamedTuple):
    """A table's accepted and rejected rows. Rejected rows are unchanged, plus a ``reason``."""

    accepted: DataFrame
    rejected: DataFrame

    def require_clean(self, table_name: str) -> None:
        """Raise ``RejectedRowsError`` with sample rows if any rows were rejected."""
        samples = self.rejected.select(to_json(struct("*"))).take(MAX_ERROR_SAMPLES)
        if samples:
            sample_text = "\n".join(row_json for (row_json,) in samples)
            raise RejectedRowsError(
                f"{table_name} has rows that cannot be typed, such as:\n{sample_text}"
            )


def first_failed_rule(rules: Mapping[str, Column | str]) -> Column:
    """Return the name of the first rule whose failure condition is true, or null if none is."""
    return coalesce(*_build_reason_columns(rules))


def all_failed_rules(rules: Mapping[str, Column | str]) -> Column:
    """Return an array of the names of all rules whose failure condition is true."""
    return array_compact(array(*_build_reason_columns(rules)))


def _build_reason_columns(rules: Mapping[str, Column | str]) -> list[Column]:
    return [
        when(expr(condition) if isinstance(condition, str) else condition, reason)
        for reason, condition in rules.items()
    ]


def split_by_rules(
    df: DataFrame,
    rules: Mapping[str, Column | str],
    columns: Sequence[str] | None = None,
) -> ValidationResult:
    """Split rows into accepted and rejected. Rejected rows keep only ``columns`` (default: all)."""
    flagged_df = df.withColumn("reason", first_failed_rule(rules))
    return ValidationResult(
        flagged_df.filter("reason IS NULL").drop("reason"),
        flagged_df.filter("reason IS NOT NULL").select(
            *(columns or df.columns), "reason"
        ),
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``n_rows``."""
    return df.groupBy(*keys).agg(count("*").alias("n_rows")).filter("n_rows > 1")
