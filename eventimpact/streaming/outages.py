"""Sessionize failed racing API requests into outages, with at most 30 minutes between failures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    floor,
    lit,
    timestamp_micros,
    unix_micros,
)

from eventimpact.functions.dates import month_start, utc_date
from eventimpact.operators.intervals import with_run_number
from eventimpact.scratch import materialize
from eventimpact.store import Transaction, Table

MAX_GAP_MICROS = 30 * 60 * 1_000_000
SPAN_COLUMNS = ("series", "first_at", "last_at")
COUNT_COLUMNS = ("n_failures", "n_throttled")


def _apply_retractions(rows: DataFrame) -> DataFrame:
    """Drop retracted outages. A retraction is a row with the same span and negated counts."""
    totals = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
    return rows.groupBy(*SPAN_COLUMNS).agg(*totals).filter("n_failures > 0")


OUTAGES = Table(
    "feed_outages",
    "series string, first_at timestamp, last_at timestamp, n_failures bigint, n_throttled bigint",
    lambda: month_start(utc_date(col("first_at"))),
    key=SPAN_COLUMNS,
    merge=_apply_retractions,
)


def update_outages(draft: Transaction, payloads: DataFrame) -> None:
    """Apply a batch's failed requests. A late failure may extend a stored outage or merge two."""
    # Failures in the same 30-minute bucket always belong to one outage. Pre-aggregating them leaves
    # one row per series and bucket, regardless of how many requests failed.
    time_bucket = floor(unix_micros("fetched_at") / MAX_GAP_MICROS)
    bursts = materialize(
        payloads.filter("http_status IS NULL OR http_status NOT BETWEEN 200 AND 299")
        .groupBy("series", time_bucket)
        .agg(
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
            count("*").alias("n_failures"),
            expr("count_if(http_status = 429) AS n_throttled"),
        )
        .select(OUTAGES.columns)
    )
    start_micros = unix_micros("first_at")
    end_micros = unix_micros("last_at")
    earliest, latest = bursts.agg(F.min(start_micros), F.max(end_micros)).first()
    if earliest is None:
        return
    candidates = (
        draft.read(OUTAGES)
        .filter(col("last_at") >= timestamp_micros(lit(earliest - MAX_GAP_MICROS)))
        .filter(col("first_at") <= timestamp_micros(lit(latest + MAX_GAP_MICROS)))
        .join(bursts.select("series").distinct(), "series", "left_semi")
    )
    intervals = bursts.withColumn("is_new", lit(True)).union(
        candidates.select("*", lit(False))
    )
    runs = with_run_number(
        intervals, ["series"], start_micros, end_micros, MAX_GAP_MICROS, "outage_no"
    )
    is_affected = bool_or("is_new").over(Window.partitionBy("series", "outage_no"))
    changed = materialize(runs.withColumn("affected", is_affected).filter("affected"))
    merged = changed.groupBy("series", "outage_no").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_failures").alias("n_failures"),
        F.sum("n_throttled").alias("n_throttled"),
    )
    retractions = changed.filter("NOT is_new").withColumns(
        {name: -col(name) for name in COUNT_COLUMNS}
    )
    draft.append(OUTAGES, merged.unionByName(retractions.select(merged.columns)))
