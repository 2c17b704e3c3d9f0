"""Price histories: the stored daily bars for each ticker, team and race date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, row_number, struct

from eventimpact.models.keys import HISTORY_KEY, HISTORY_BAR_KEY
from eventimpact.settings import estimate_sort_partitions

# Deduplication keeps the bar with the highest values in these columns, compared in order.
DEDUP_ORDER_COLUMNS = [
    "ticker_close",
    "volume",
    "ticker_open",
    "high",
    "low",
    "currency",
]
STAGED_VALUE_COLUMNS = [
    "currency",
    "ticker_open",
    "ticker_close",
    "high",
    "low",
    "volume",
]


def repartition_by_history(prices: DataFrame) -> DataFrame:
    """Repartition by history key into bounded-size partitions, regardless of input split size."""
    return prices.repartition(estimate_sort_partitions(prices), *HISTORY_KEY)


def compacted(prices: DataFrame) -> DataFrame:
    """Deduplicate to one full row per history and trading day. The resulting mart is unchanged."""
    deduplicated = (
        repartition_by_history(prices)
        .groupBy(*HISTORY_BAR_KEY)
        .agg(F.max(struct(*DEDUP_ORDER_COLUMNS)).alias("kept"))
    )
    return deduplicated.select(
        *HISTORY_BAR_KEY, *[f"kept.{name}" for name in STAGED_VALUE_COLUMNS]
    )


def daily_closes(prices: DataFrame) -> DataFrame:
    """Return only the closing prices that ``compacted`` would keep, which avoids a sort."""
    return (
        repartition_by_history(prices)
        .groupBy(*HISTORY_BAR_KEY)
        .agg(F.max("ticker_close").alias("ticker_close"))
    )


def with_day_offsets(bars: DataFrame) -> DataFrame:
    """Add each bar's trading-day offset from the race, and its history's first and last dates.

    The last bar before the race is -1, the first after it is 1, and a race-day bar is 0. ``bars``
    must have one row per history and day, so that the date range bounds each window partition.
    """
    date_window = Window.partitionBy(*HISTORY_KEY).orderBy("ticker_date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    indexed_bars = bars.withColumns(
        {
            "_index": row_number().over(date_window),
            "_before": expr("count_if(ticker_date < race_date)").over(full_window),
            "_until": expr("count_if(ticker_date <= race_date)").over(full_window),
            "first_date": F.min("ticker_date").over(full_window),
            "last_date": F.max("ticker_date").over(full_window),
        }
    )
    offset_expr = (
        "int(_index - if(ticker_date > race_date, _until, _before + 1)) AS day_offset"
    )
    return indexed_bars.selectExpr(
        *bars.columns, offset_expr, "first_date", "last_date"
    )


def with_race_side(prices: DataFrame) -> DataFrame:
    """Label bars as 'before' or 'after' their race, dropping race-day bars."""
    non_race_day_bars = prices.filter("ticker_date != race_date")
    return non_race_day_bars.withColumn(
        "side", expr("if(ticker_date < race_date, 'before', 'after')")
    )


def rank_closes_on_side(prices: DataFrame, side: str) -> DataFrame:
    """Return the closes before or after each race, ranked in ``rn`` by proximity to the race date."""
    closes = daily_closes(with_race_side(prices).filter(col("side") == side))
    proximity_window = Window.partitionBy(*HISTORY_KEY).orderBy(
        F.abs(datediff("ticker_date", "race_date"))
    )
    return closes.withColumn("rn", row_number().over(proximity_window))


def get_date_bounds(prices: DataFrame) -> DataFrame:
    """Return each history's first and last trading day."""
    return prices.groupBy(*HISTORY_KEY).agg(
        F.min("ticker_date").alias("first_date"),
        F.max("ticker_date").alias("last_date"),
    )


def get_ticker_currencies(prices: DataFrame) -> DataFrame:
    """Return each ticker's display currency and its number of distinct stored currencies."""
    return (
        prices.select("ticker", "currency")
        .distinct()
        .groupBy("ticker")
        .agg(
            F.min("currency").alias("currency"), count("currency").alias("n_currencies")
        )
    )
