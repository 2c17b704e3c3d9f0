"""Summaries of the mart by season, finish, team and racing driver."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    grouping_id,
    lag,
    lit,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from eventimpact.functions.aggregates import positive_fraction
from eventimpact.functions.prices import round_for_comparison, finish_band
from eventimpact.models.keys import SEASON_KEY, TEAM_RACE_KEY, TEAM_SEASON_KEY
from eventimpact.models.mart import compute_team_race_averages, filter_non_null_changes
from eventimpact.operators.joins import null_safe_join, skew_join
from eventimpact.operators.medians import median_by

# Grain labels, indexed by how many of the three grouping columns are rolled up.
GRAINS = ["team", "series", "season", "all"]
FORM_WINDOW_RACES = 5
# A finish is a surprise if it is at most half, or at least twice, the team's prior mean position.
SURPRISE_FACTOR = 2
MIN_PRIOR_RACES = 3


def summarize_by_season(mart: DataFrame, reloaded_seasons: DataFrame) -> DataFrame:
    """Return counts and mean price change per season, flagging those in ``reloaded_seasons``."""
    totals = mart.groupBy(*SEASON_KEY).agg(
        count_distinct("round").alias("n_rounds"),
        count("*").alias("n_rows"),
        avg("price_change_pct").alias("avg_variation"),
    )
    reload_flags = reloaded_seasons.distinct().withColumn("reloaded", lit(True))
    summary = totals.join(reload_flags, SEASON_KEY, "left").fillna(False, "reloaded")
    return summary.select(
        *SEASON_KEY, "reloaded", "n_rounds", "n_rows", "avg_variation"
    )


def summarize_by_finish(mart: DataFrame) -> DataFrame:
    """Summarize the distribution of price changes by season and finishing position band."""
    summary = median_by(
        filter_non_null_changes(mart).withColumn(
            "finish", finish_band("best_position")
        ),
        ["season", "finish"],
        "price_change_pct",
        "median_variation",
        count("*").alias("n_rows"),
        avg("price_change_pct").alias("avg_variation"),
        stddev_samp("price_change_pct").alias("stddev_variation"),
        positive_fraction("price_change_pct").alias("share_up"),
    )
    return summary.select(
        "season",
        "finish",
        "n_rows",
        "avg_variation",
        "median_variation",
        "stddev_variation",
        "share_up",
    )


def build_rollup(mart: DataFrame) -> DataFrame:
    """Roll up the mart by team, series, season and overall. Means weight each mart row equally."""
    # Pre-aggregate across races, because the rollup expands each input row into four.
    per_ticker = mart.groupBy("season", "series", "constructor", "ticker").agg(
        count("*").alias("n_rows"),
        count("price_change_pct").alias("n_changes"),
        F.sum("price_change_pct").alias("total"),
        F.min("price_change_pct").alias("lowest"),
        F.max("price_change_pct").alias("highest"),
    )
    totals = per_ticker.rollup("season", "series", "constructor").agg(
        F.sum("n_rows").alias("n_rows"),
        count_distinct("ticker").alias("n_tickers"),
        F.sum("n_changes").alias("n_changes"),
        try_divide(F.sum("total"), F.sum("n_changes")).alias("avg_variation"),
        F.min("lowest").alias("min_variation"),
        F.max("highest").alias("max_variation"),
        get(lit(GRAINS), bit_count(grouping_id())).alias("grain"),
    )
    return totals.select("grain", *totals.columns[:-1])


def compute_form_trend(mart: DataFrame) -> DataFrame:
    """Compute places gained, moving average price change and price gain streak per team and race."""
    # One row per race date, so window partition size is bounded by the race calendar.
    team_window = Window.partitionBy("series", "constructor").orderBy("race_date")
    races = compute_team_race_averages(mart).withColumn(
        "race_no", row_number().over(team_window)
    )
    last_streak_reset = F.max(
        when(round_for_comparison("race_avg") > 0, 0).otherwise(col("race_no"))
    )
    return races.withColumns(
        {
            "places_gained": lag("best_position").over(team_window)
            - col("best_position"),
            "moving_avg": avg("race_avg").over(
                team_window.rowsBetween(1 - FORM_WINDOW_RACES, 0)
            ),
            "up_streak": col("race_no") - last_streak_reset.over(team_window),
        }
    ).drop("race_no")


def summarize_by_surprise(results: DataFrame, mart: DataFrame) -> DataFrame:
    """Summarize price changes by season and finish category: 'better', 'worse' or 'expected'.

    The expected finish is the team's mean finish on earlier race dates in the same season.
    """
    group_keys = [*TEAM_SEASON_KEY, "race_date"]
    finishes = (
        results.groupBy(*group_keys).agg(F.min("position").alias("finish")).dropna()
    )
    # One row per race date, so window partition size is bounded by the race calendar.
    season_window = Window.partitionBy(*TEAM_SEASON_KEY).orderBy("race_date")
    expected_finish = avg("finish").over(
        season_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    surprise = (
        when(col("finish") * SURPRISE_FACTOR <= expected_finish, "better")
        .when(col("finish") >= expected_finish * SURPRISE_FACTOR, "worse")
        .otherwise("expected")
    )
    has_min_history = row_number().over(season_window) > MIN_PRIOR_RACES
    classified_finishes = finishes.select(
        *group_keys, when(has_min_history, surprise).alias("surprise")
    ).dropna()
    return (
        skew_join(filter_non_null_changes(mart), classified_finishes, group_keys)
        .groupBy("season", "surprise")
        .agg(
            count("*").alias("n_rows"),
            avg("price_change_pct").alias("avg_variation"),
            positive_fraction("price_change_pct").alias("share_up"),
        )
    )


def summarize_by_driver(results: DataFrame, mart: DataFrame) -> DataFrame:
    """Compute mean price change per driver and season, overall and as the team's best finisher."""
    entries = results.groupBy(*TEAM_RACE_KEY, "driver").agg(
        F.min("position").alias("position")
    )
    # Pre-aggregate sponsors per team and race to avoid a many-to-many join of entries and tickers.
    race_totals = (
        filter_non_null_changes(mart)
        .groupBy(*TEAM_RACE_KEY, "best_position")
        .agg(F.sum("price_change_pct").alias("total"), count("*").alias("n_changes"))
    )
    joined = null_safe_join(entries, race_totals, TEAM_RACE_KEY)
    return (
        joined.withColumn("led", expr("position = best_position"))
        .groupBy(*SEASON_KEY, "driver")
        .agg(
            count("*").alias("n_entries"),
            count_if("led").alias("n_led"),
            expr("sum(total) / sum(n_changes) AS avg_variation"),
            expr(
                "sum(if(led, total, 0)) / sum(if(led, n_changes, NULL)) AS avg_led_variation"
            ),
        )
    )
