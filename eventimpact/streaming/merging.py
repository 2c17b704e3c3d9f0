"""Merge-on-read tables, where each batch appends only its own changes regardless of table size.

Rows are merged by key at read time. The store compacts a partition once it has many files, so a
month is rewritten once every few dozen batches rather than on every batch.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, desc, lit

from eventimpact.operators.joins import null_safe_join
from eventimpact.operators.ordering import first_per_group
from eventimpact.store import NULL_PARTITION, Transaction, Table


def fold_into(
    draft: Transaction, table: Table, rows: DataFrame, clustered: bool = False
) -> DataFrame:
    """Append a batch's partial results and return the written rows.

    The table's ``merge`` must be commutative and associative, so that the result does not depend
    on batch boundaries.
    """
    draft.append(table, rows, clustered)
    return draft.last_written(table)


def define_versioned_table(
    name: str, schema: str, partition: Callable[[], Column], key: Sequence[str]
) -> Table:
    """Define a table that keeps the latest row per key written by ``upsert_versioned_rows``."""

    def get_latest_rows(rows: DataFrame) -> DataFrame:
        return first_per_group(rows, key, [desc("version")])

    return Table(
        name, f"{schema}, version int", partition, key=tuple(key), merge=get_latest_rows
    )


def upsert_versioned_rows(
    draft: Transaction, table: Table, rows: DataFrame
) -> DataFrame:
    """Upsert ``rows`` into a table from ``define_versioned_table`` and return the written rows."""
    return fold_into(draft, table, rows.withColumn("version", lit(draft.version + 1)))


def read_merged_rows(draft: Transaction, table: Table, keys: DataFrame) -> DataFrame:
    """Read the merged rows matching ``keys``, which must include the table's leading key column."""
    candidates = read_candidate_rows(draft, table, keys)
    return table.merge(
        null_safe_join(candidates, keys.distinct(), keys.columns, "left_semi")
    )


def read_candidate_rows(draft: Transaction, table: Table, keys: DataFrame) -> DataFrame:
    """Read the unmerged rows that may match ``keys``.

    The scan is pruned to the keys' partitions. Files are sorted by key, so a range filter on the
    leading key column skips most of a partition when there are few keys.
    """
    leading_key = table.key[0]
    partition_value = coalesce(table.partition().cast("string"), lit(NULL_PARTITION))
    partitions, min_key, max_key = keys.agg(
        collect_set(partition_value), F.min(leading_key), F.max(leading_key)
    ).first()
    return draft.read_unmerged(table, partitions).filter(
        col(leading_key).between(min_key, max_key)
    )
