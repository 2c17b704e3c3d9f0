"""Skew-aware joins that distribute hot keys across tasks.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle, and it detects skew by input size. It therefore misses joins to a freshly aggregated
lookup, and joins with a large fan-out. These operators count rows per key and salt the hot keys.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    unix_date,
    xxhash64,
)

from eventimpact.scratch import materialize
from eventimpact.settings import get_rows_per_task, get_shuffle_partitions

# Above this limit, hot keys are joined as a materialized table, so AQE can split the join.
MAX_BROADCAST_KEYS = 20_000
# Keys are hashed into this many buckets to bound the broadcast size.
KEY_HASH_BUCKETS = 1 << 20

SALT_COUNT_COL = "_ways"
SALT_COL = "_salt"
BUCKET_COL = "_bucket"


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join on shared key columns using null-safe equality.

    A null-safe join never reuses an existing partitioning, so AQE is free to split it.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    if condition is not None:
        join_condition &= condition
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def split_by_hash(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose keys may be in ``lookup`` and the rest, without shuffling it."""
    hash_bucket = pmod(xxhash64(*keys), KEY_HASH_BUCKETS)
    lookup_buckets = broadcast(lookup.select(hash_bucket.alias("_slot")).distinct())
    same_bucket = hash_bucket == col("_slot")
    return df.join(lookup_buckets, same_bucket, "left_semi"), df.join(
        lookup_buckets, same_bucket, "left_anti"
    )


class HotKeys:
    """Keys with too many rows for one task, and the number of salt buckets for each.

    ``fan_out`` is the estimated number of join output rows per input row. Counting the keys runs
    one small job, and the result can be reused across joins. ``part_rows`` sets the rows per salt
    bucket when that must be independent of the session's settings.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        fan_out: float = 1,
        part_rows: int | None = None,
    ):
        spark = df.sparkSession
        rows_per_salt = part_rows or max(1, int(get_rows_per_task(spark) / fan_out))
        self.keys = list(keys)
        self._fans_out = fan_out > 1
        self._ways = None
        salt_counts = (
            df.groupBy(*keys)
            .agg(ceil(count("*") / rows_per_salt).cast("int").alias(SALT_COUNT_COL))
            .filter(f"{SALT_COUNT_COL} > 1")
        )
        collected = salt_counts.limit(MAX_BROADCAST_KEYS + 1).toArrow()
        if collected.num_rows > MAX_BROADCAST_KEYS:
            self._ways = materialize(salt_counts)
        elif collected.num_rows:
            self._ways = broadcast(spark.createDataFrame(collected, salt_counts.schema))

    def scatter(
        self, df: DataFrame, by: Sequence[str] = (), name: str = SALT_COL
    ) -> DataFrame:
        """Assign each row a hash-based salt that is deterministic across task retries."""
        salt = pmod(xxhash64(*(by or df.columns)), col(SALT_COUNT_COL)).cast("int")
        return self._with_ways(df).withColumn(name, salt).drop(SALT_COUNT_COL)

    def replicate(self, df: DataFrame, name: str = SALT_COL) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        salts = explode(sequence(lit(0), col(SALT_COUNT_COL) - 1))
        return self._with_ways(df).withColumn(name, salts).drop(SALT_COUNT_COL)

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
        condition: Column | None = None,
    ) -> DataFrame:
        """Run a ``null_safe_join``, salting ``df`` and replicating ``lookup`` for hot keys."""
        keys = [*self.keys, *also_on]
        if self._ways is not None:
            df = self.scatter(df)
            lookup = self.replicate(lookup)
            keys = [*keys, SALT_COL]
            if self._fans_out:
                # Force a sort-merge join: a broadcast join would not redistribute a hot key's output.
                lookup = lookup.hint("merge")
        return null_safe_join(df, lookup, keys, how, condition).drop(SALT_COL)

    def _with_ways(self, df: DataFrame) -> DataFrame:
        if self._ways is None:
            return df.withColumn(SALT_COUNT_COL, lit(1))
        return null_safe_join(df, self._ways, self.keys, "left").fillna(
            1, SALT_COUNT_COL
        )


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    fan_out: float = 1,
) -> DataFrame:
    """Run a salted ``null_safe_join``. Expects distinct ``df`` rows and few lookup rows per key."""
    return HotKeys(df, keys, fan_out).join(df, lookup, how)


def range_join(
    windows: DataFrame,
    points: DataFrame,
    keys: Sequence[str] | HotKeys,
    date_col: str,
    start: str = "start_date",
    end: str = "end_date",
    bucket_days: int = 16,
    keep_unmatched: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Join each window to the points with matching keys and ``start <= date_col < end``.

    Both sides are bucketed by ``bucket_days``, ideally about one window length, so a window is only
    compared with nearby points. Pass ``HotKeys`` if a key may have many overlapping windows. With
    ``keep_unmatched``, a window also gets a null-padded row for each of its unmatched buckets,
    which suits aggregating by window afterwards. When ``keys`` are column names, ``tasks`` sets
    the number of join partitions; null keys then never match.
    """

    def to_bucket(col_name: str, offset_days: int = 0) -> Column:
        return floor((unix_date(col_name) + offset_days) / bucket_days)

    window_buckets = explode(sequence(to_bucket(start), to_bucket(end, -1)))
    in_range = expr(f"`{start}` <= `{date_col}` AND `{date_col}` < `{end}`")
    windows = windows.withColumn(BUCKET_COL, window_buckets)
    points = points.withColumn(BUCKET_COL, to_bucket(date_col))
    how = "left" if keep_unmatched else "inner"
    if isinstance(keys, HotKeys):
        return keys.join(windows, points, how, [BUCKET_COL], in_range).drop(BUCKET_COL)
    join_keys = [*keys, BUCKET_COL]
    if tasks is None:
        return null_safe_join(windows, points, join_keys, how, in_range).drop(
            BUCKET_COL
        )
    # Use plain equality, because a null-safe join would not preserve the explicit partitioning.
    aliases = {key: f"_other_{key}" for key in join_keys}
    keys_match = expr(
        " AND ".join(f"`{key}` = `{alias}`" for key, alias in aliases.items())
    )
    points = points.withColumnsRenamed(aliases).repartition(tasks, *aliases.values())
    joined = windows.repartition(tasks, *join_keys).join(
        points.hint("merge"), keys_match & in_range, how
    )
    return joined.drop(BUCKET_COL, *aliases.values())


def count_cooccurrences(
    memberships: DataFrame, group_col: str, member_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Count shared groups per member pair, returning ``within``, member_a < member_b and n_shared.

    This is a sparse self-product of the distinct ``memberships``, so pairs with no shared group are
    never generated. Large groups are split into square tiles sized for about one task each.
    """
    keys = [*within, group_col]
    tile_side = math.sqrt(get_rows_per_task(memberships.sparkSession))
    hot_keys = HotKeys(memberships, keys, fan_out=tile_side)

    def build_join_side(
        member_alias: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        tiled = hot_keys.replicate(
            hot_keys.scatter(memberships, [member_col], salt_col), replica_col
        )
        return tiled.withColumnRenamed(member_col, member_alias)

    left_col = f"{member_col}_a"
    right_col = f"{member_col}_b"
    tile_keys = [*keys, "_row", "_column"]
    return (
        build_join_side(left_col, "_row", "_column")
        .repartition(get_shuffle_partitions(memberships.sparkSession), *tile_keys)
        .join(build_join_side(right_col, "_column", "_row"), tile_keys)
        .filter(col(left_col) < col(right_col))
        .groupBy(*within, left_col, right_col)
        .agg(count("*").alias("n_shared"))
    )
