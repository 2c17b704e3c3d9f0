"""Build the mart of sponsor closing prices before and after each race, with the team's best finish."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eventimpact.functions.aggregates import deterministic_mean
from eventimpact.functions.prices import percent_change
from eventimpact.models.histories import get_date_bounds
from eventimpact.models.keys import (
    HISTORY_KEY,
    SPONSOR_EVENT_KEY,
    TEAM_DATE_KEY,
    TEAM_RACE_KEY,
)
from eventimpact.models.requests import WINDOW_DAYS, get_sponsor_events
from eventimpact.models.tables import MART
from eventimpact.operators.asof import find_nearest_before_and_after
from eventimpact.operators.joins import HotKeys, range_join, skew_join

CLOSE_COLUMNS = ["before_close", "after_close", "price_change_pct"]
TWO_SIDED_CONDITION = "before_date IS NOT NULL AND after_date IS NOT NULL"
PODIUM_CONDITION = "best_position BETWEEN 1 AND 3"


def get_history_closes(
    prices: DataFrame,
    keys: Sequence[str] = HISTORY_KEY,
    close_col: str = "ticker_close",
    **extra_aggs: Column
) -> DataFrame:
    """Return each history's nearest trading days before and after the race, with their closes.

    Race-day bars are excluded. A null close does not fall back to another day.
    """
    return (
        find_nearest_before_and_after(
            prices, keys, "race_date", "ticker_date", close_col, **extra_aggs
        )
        .withColumnsRenamed(
            {"before_value": "before_close", "after_value": "after_close"}
        )
        .withColumn("price_change_pct", percent_change("before_close", "after_close"))
    )


def best_positions(results: DataFrame, position: str = "position") -> DataFrame:
    """Return each team's best finishing position in each race."""
    return results.groupBy(*TEAM_RACE_KEY).agg(F.min(position).alias("best_position"))


def find_skewed_teams(prices: DataFrame) -> HotKeys:
    """Find teams with enough stored prices that joins on their histories need salting."""
    return HotKeys(prices, ["constructor"], fan_out=1 / (2 * WINDOW_DAYS))


def join_finishes(
    histories: DataFrame, finishes: DataFrame, skewed_teams: HotKeys
) -> DataFrame:
    """Join history rows to finishes on team and race date."""
    return skewed_teams.join(
        histories, finishes.dropna(subset=TEAM_DATE_KEY), also_on=["race_date"]
    )


def join_closes(finishes: DataFrame, prices: DataFrame) -> DataFrame:
    """Join finishes to the closes of two-sided histories on team and race date."""
    return join_finishes(
        get_history_closes(prices).filter(TWO_SIDED_CONDITION),
        finishes,
        find_skewed_teams(prices),
    )


def build_mart(results: DataFrame, prices: DataFrame) -> DataFrame:
    """Build one row per team, race and ticker, aggregating both inputs before the join."""
    return join_closes(best_positions(results), prices).select(MART.columns)


def get_priced_races(results: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the teams and races that have mart rows, without a per-sponsor fan-out."""
    two_sided = get_date_bounds(prices).filter(
        "first_date < race_date AND race_date < last_date"
    )
    team_races = results.select(TEAM_RACE_KEY).distinct().dropna(subset=TEAM_DATE_KEY)
    return skew_join(
        team_races, two_sided.select(TEAM_DATE_KEY).distinct(), TEAM_DATE_KEY
    )


def with_feed_closes(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Add the closes in each request's window, computed once per ticker and race date."""
    bars_in_window = range_join(
        get_sponsor_events(requests), bars, ["ticker"], "ticker_date"
    )
    return skew_join(
        requests,
        get_history_closes(bars_in_window, SPONSOR_EVENT_KEY, "close"),
        SPONSOR_EVENT_KEY,
    )


def build_mart_from_bars(
    results: DataFrame, requests: DataFrame, bars: DataFrame
) -> DataFrame:
    """Build the mart that loading ``requests`` would produce, without duplicating bars per team."""
    closes = with_feed_closes(requests, bars).filter(TWO_SIDED_CONDITION)
    skewed_teams = HotKeys(requests, ["constructor"])
    return join_finishes(closes, best_positions(results), skewed_teams).select(
        MART.columns
    )


def filter_non_null_changes(mart: DataFrame) -> DataFrame:
    """Return the mart rows with a non-null price change."""
    return mart.filter("price_change_pct IS NOT NULL")


def compute_team_race_averages(mart: DataFrame) -> DataFrame:
    """Compute the best finish and mean price change (``race_avg``) per series, team and race date."""
    return (
        filter_non_null_changes(mart)
        .groupBy("series", *TEAM_DATE_KEY)
        .agg(
            F.min("best_position").alias("best_position"),
            deterministic_mean(col("price_change_pct")).alias("race_avg"),
        )
    )
