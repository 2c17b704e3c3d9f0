"""Price, volume and daily range metrics within the stored event windows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    expr,
    lag,
    lead,
    least,
    struct,
    try_divide,
    unix_date,
    when,
)

from eventimpact.functions.aggregates import positive_fraction
from eventimpact.functions.prices import finish_band, percent_change
from eventimpact.models.histories import compacted, daily_closes, with_day_offsets
from eventimpact.models.keys import HISTORY_KEY, SPONSOR_EVENT_KEY, TEAM_DATE_KEY
from eventimpact.models.mart import best_positions, find_skewed_teams, join_finishes
from eventimpact.models.requests import (
    WINDOW_DAYS,
    MAX_WINDOW_CALENDAR_DAYS,
    with_event_window,
)


def compute_path_points(results: DataFrame, prices: DataFrame) -> DataFrame:
    """Express each mart row's positive closes near the race as ``path_pct`` from the pre-race close.

    The pre-race close comes from offset -1 of the same history, so prices are read only once.
    """
    before_close = expr("max(if(day_offset = -1, ticker_close, NULL))")
    points = (
        with_day_offsets(daily_closes(prices))
        .withColumn("before_close", before_close.over(Window.partitionBy(*HISTORY_KEY)))
        .filter("last_date > race_date AND before_close > 0 AND ticker_close > 0")
        .filter(F.abs("day_offset") <= WINDOW_DAYS)
        .withColumn("path_pct", percent_change("before_close", "ticker_close"))
        .select(*HISTORY_KEY, "day_offset", "path_pct")
    )
    finishes = best_positions(results).withColumn(
        "finish", finish_band("best_position")
    )
    return join_finishes(
        points, finishes.select(*TEAM_DATE_KEY, "finish"), find_skewed_teams(prices)
    )


def compute_mean_paths(points: DataFrame) -> DataFrame:
    """Compute the mean price path for each band of finishing positions."""
    return points.groupBy("finish", "day_offset").agg(
        count("*").alias("n_bars"),
        avg("path_pct").alias("avg_path_pct"),
        positive_fraction("path_pct").alias("share_up"),
    )


def compute_activity_change(prices: DataFrame) -> DataFrame:
    """Compute each price history's mean volume and mean daily range before and after its race."""
    daily_range = when(expr("0 < low AND low <= high"), percent_change("low", "high"))
    is_pre_race = expr("ticker_date < race_date")
    is_post_race = expr("ticker_date > race_date")

    def avg_if(condition: Column, value: Column) -> Column:
        return avg(when(condition, value))

    volume_before = avg_if(is_pre_race, col("volume"))
    volume_after = avg_if(is_post_race, col("volume"))
    return (
        compacted(prices)
        .groupBy(*HISTORY_KEY)
        .agg(
            volume_before.alias("volume_before"),
            volume_after.alias("volume_after"),
            try_divide(volume_after, volume_before).alias("volume_ratio"),
            avg_if(is_pre_race, daily_range).alias("range_before"),
            avg_if(is_post_race, daily_range).alias("range_after"),
        )
    )


def find_overlapping_races(prices: DataFrame) -> DataFrame:
    """Count the ticker's other races in each event window, and the days to its nearest race."""
    # Aggregate to one row per day first, so window partition size is bounded by the date range.
    events = prices.groupBy(*SPONSOR_EVENT_KEY).agg(
        count_distinct("constructor").alias("n_teams")
    )
    ticker_window = Window.partitionBy("ticker").orderBy(unix_date("race_date"))
    nearby_races = collect_list(struct(col("race_date").alias("day"), "n_teams"))
    days_to_nearest = least(
        datediff("race_date", lag("race_date").over(ticker_window)),
        datediff(lead("race_date").over(ticker_window), "race_date"),
    )
    overlaps_sql = "filter(nearby, e -> e.day != race_date AND start_date <= e.day AND e.day < end_date)"
    return (
        with_event_window(events)
        .withColumns(
            {
                "nearby": nearby_races.over(
                    ticker_window.rangeBetween(
                        -MAX_WINDOW_CALENDAR_DAYS, MAX_WINDOW_CALENDAR_DAYS
                    )
                ),
                "nearest_days": days_to_nearest,
            }
        )
        .withColumn("others", expr(overlaps_sql))
        .selectExpr(
            *events.columns,
            "bigint(size(others)) AS n_other_dates",
            "aggregate(others, 0L, (total, e) -> total + e.n_teams) AS n_other_histories",
            "nearest_days",
        )
    )
