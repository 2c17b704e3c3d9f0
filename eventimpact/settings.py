"""Default settings, Spark configuration helpers and the SparkSession used by the CLI."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

# Named queries default to a fixed as-of date instead of today so that results are reproducible.
DEFAULT_AS_OF = date(2026, 9, 27)

ROWS_PER_TASK_KEY = "spark.eventimpact.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000
ROWS_PER_SORT_KEY = "spark.eventimpact.rowsPerSort"
DEFAULT_ROWS_PER_SORT = 1_000_000
# Smaller partitions are not worth the task overhead.
MIN_ROWS_PER_SORT = 10_000

SQL_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
}
# A load or micro-batch overflows Spark's default codegen cache. Can only be set at startup.
STATIC_DEFAULTS = {"spark.sql.codegen.cache.maxEntries": "2000"}


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a single key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for stages whose small input AQE would coalesce."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_sort_partitions(df: DataFrame) -> int:
    """Estimate the partitions needed to sort ``df`` in memory on all cores. Triggers a count."""
    spark, n_rows = df.sparkSession, df.count()
    cores = spark.sparkContext.defaultParallelism
    min_tasks = math.ceil(
        n_rows / int(spark.conf.get(ROWS_PER_SORT_KEY, str(DEFAULT_ROWS_PER_SORT)))
    )
    rounded_tasks = math.ceil(min_tasks / cores) * cores
    return max(1, min_tasks, min(rounded_tasks, n_rows // MIN_ROWS_PER_SORT))


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def build_session() -> SparkSession:
    """Return the active session or create one. ``spark-submit`` overrides ``SQL_DEFAULTS``."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    builder = SparkSession.builder.appName("eventimpact").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.config(map=STATIC_DEFAULTS).getOrCreate()
    submit_conf = SparkConf()
    for key, value in SQL_DEFAULTS.items():
        if not submit_conf.contains(key):
            spark.conf.set(key, value)
    return spark
