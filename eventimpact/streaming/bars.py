"""Daily bars and weekly candles from a stream with duplicate, corrected and late deliveries."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    collect_set,
    count,
    expr,
    lit,
    struct,
    unix_date,
    zeroifnull,
)

from eventimpact.functions.dates import month_start, week_start
from eventimpact.settings import estimate_sort_partitions
from eventimpact.sources.bars import BAR_KEYS, BAR_VALUE_COLUMNS, normalize_deliveries
from eventimpact.store import Transaction, Table
from eventimpact.streaming.merging import (
    fold_into,
    read_candidate_rows,
    upsert_versioned_rows,
    define_versioned_table,
)


def _merge_latest_bars(bars: DataFrame) -> DataFrame:
    merged = bars.groupBy(*BAR_KEYS).agg(
        F.max(struct("fetched_at", *BAR_VALUE_COLUMNS)).alias("newest"),
        F.sum("n_deliveries").alias("n_deliveries"),
    )
    return merged.select(*BAR_KEYS, "newest.*", "n_deliveries")


# Both tables are partitioned by the month in which a week starts, so no week spans two partitions.
DAILY_BARS = Table(
    "daily_bars",
    "ticker string, ticker_date date, bar_id bigint, exchange string, open double, high double, "
    "low double, close double, volume bigint, n_deliveries bigint, fetched_at timestamp",
    lambda: month_start(week_start("ticker_date")),
    key=tuple(BAR_KEYS),
    merge=_merge_latest_bars,
)
WEEKLY_CANDLES = define_versioned_table(
    "weekly_candles",
    "ticker string, week_start date, open double, high double, low double, close double, "
    "volume bigint, n_days bigint",
    lambda: month_start("week_start"),
    key=["ticker", "week_start"],
)
# The candle job has its own bars table: two streams writing to one would double-count deliveries.
CANDLE_BARS = replace(DAILY_BARS, name="candle_bars")


def upsert_bars(
    draft: Transaction,
    deliveries: DataFrame,
    exchanges: DataFrame,
    table: Table = DAILY_BARS,
) -> DataFrame:
    """Upsert the latest delivery per ticker and day. Stale ones only increment ``n_deliveries``."""
    normalized = normalize_deliveries(deliveries, exchanges).withColumn(
        "n_deliveries", lit(1)
    )
    # Each date range spans few months, so the merge and the write can share one shuffle.
    partitioned = normalized.repartitionByRange(
        estimate_sort_partitions(deliveries), "ticker_date", "ticker"
    )
    return fold_into(draft, table, _merge_latest_bars(partitioned), clustered=True)


def update_candles(
    draft: Transaction, deliveries: DataFrame, exchanges: DataFrame
) -> None:
    """Recompute the affected candles from all their bars, since a correction can lower a high."""
    changed_bars = upsert_bars(draft, deliveries, exchanges, CANDLE_BARS)
    upsert_versioned_rows(
        draft,
        WEEKLY_CANDLES,
        weekly_candles(_get_affected_week_bars(draft, changed_bars)),
    )


def _get_affected_week_bars(draft: Transaction, changed_bars: DataFrame) -> DataFrame:
    """Return the merged bars for every ticker and week in ``changed_bars``.

    The join, merge and candle aggregation share one shuffle by ticker. Skew is limited because the
    calendar bounds both a ticker's weeks and its bars in each stored batch.
    """
    # Epoch day 0 is not a Monday, so it is a safe sentinel week for bars with a null date.
    week = zeroifnull(unix_date(week_start("ticker_date")))
    affected_weeks = changed_bars.groupBy("ticker").agg(
        collect_set(week).alias("weeks")
    )
    candidates = read_candidate_rows(draft, CANDLE_BARS, changed_bars)
    n_partitions = estimate_sort_partitions(candidates)
    candidates, affected_weeks = (
        df.repartition(n_partitions, "ticker") for df in (candidates, affected_weeks)
    )
    joined = candidates.join(affected_weeks.hint("shuffle_hash"), "ticker")
    return CANDLE_BARS.merge(joined.filter(array_contains("weeks", week)))


def weekly_candles(bars: DataFrame) -> DataFrame:
    """Aggregate bars into one OHLCV candle per ticker and Monday-to-Sunday week, ignoring nulls."""
    return bars.groupBy("ticker", week_start("ticker_date").alias("week_start")).agg(
        expr("min_by(open, ticker_date) FILTER (WHERE open IS NOT NULL) AS open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        expr("max_by(close, ticker_date) FILTER (WHERE close IS NOT NULL) AS close"),
        F.sum("volume").alias("volume"),
        count("*").alias("n_days"),
    )
