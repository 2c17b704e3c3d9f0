"""Backtest a long-short strategy on published race results, excluding transaction costs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from eventimpact.functions.prices import percent_change
from eventimpact.models.histories import compacted, with_day_offsets
from eventimpact.models.keys import HISTORY_KEY
from eventimpact.models.mart import (
    PODIUM_CONDITION,
    best_positions,
    find_skewed_teams,
    join_finishes,
)

HOLDING_DAYS = 5


def compute_podium_spreads(results: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the long-short spread of podium teams' sponsors over the rest, per series and date.

    A trade enters at the first open after the race and exits at the last positive close within
    ``HOLDING_DAYS`` trading days. Race dates without both long and short trades are excluded.
    ``total_pct`` is the cumulative spread, and ``drawdown_pct`` is its drop from the running peak.
    """
    holding_period_bars = with_day_offsets(compacted(prices)).filter(
        f"first_date < race_date AND day_offset BETWEEN 1 AND {HOLDING_DAYS}"
    )
    returns = (
        holding_period_bars.groupBy(*HISTORY_KEY)
        .agg(
            expr("max(ticker_open) FILTER (WHERE day_offset = 1) AS entry"),
            expr(
                "max_by(ticker_close, day_offset) FILTER (WHERE ticker_close > 0) AS exit"
            ),
        )
        .filter("entry > 0 AND exit > 0")
        .withColumn("return_pct", percent_change("entry", "exit"))
    )
    finishes = best_positions(results).filter("best_position IS NOT NULL")
    long_mean = expr("avg(return_pct) FILTER (WHERE is_long)")
    short_mean = expr("avg(return_pct) FILTER (WHERE NOT is_long)")
    spreads = (
        join_finishes(returns, finishes, find_skewed_teams(prices))
        .withColumn("is_long", expr(PODIUM_CONDITION))
        .groupBy("series", "race_date")
        .agg(
            expr("count_if(is_long) AS n_long"),
            expr("count_if(NOT is_long) AS n_short"),
            (long_mean - short_mean).alias("spread_pct"),
        )
        .filter("n_long > 0 AND n_short > 0")
    )
    # Each series has one row per race date, so window partitions stay small.
    running_window = Window.partitionBy("series").orderBy("race_date")
    peak = greatest(lit(0.0), F.max("total_pct").over(running_window))
    totals = spreads.withColumn("total_pct", F.sum("spread_pct").over(running_window))
    return totals.withColumn("drawdown_pct", peak - col("total_pct"))
