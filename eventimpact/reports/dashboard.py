"""Dashboard tables, built for all teams and races or for a single selection."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, lit, row_number

from eventimpact.functions.prices import (
    change_label,
    round_for_comparison,
    direction,
    format_price,
)
from eventimpact.models.histories import (
    compacted,
    get_ticker_currencies,
    with_day_offsets,
)
from eventimpact.models.keys import (
    HISTORY_KEY,
    MART_KEY,
    SEASON_KEY,
    TEAM_RACE_KEY,
    TEAM_SEASON_KEY,
)
from eventimpact.models.mart import CLOSE_COLUMNS
from eventimpact.models.teams import with_display_name
from eventimpact.operators.joins import HotKeys, skew_join
from eventimpact.operators.ordering import first_per_group, with_row_number
from eventimpact.scratch import materialize

# The dashboard selects races by name, so rounds of a season that share a name are shown together.
RACE_NAME_KEYS = [*SEASON_KEY, "race_name"]
SELECTION_KEYS = [*TEAM_SEASON_KEY, "race_name"]
LABEL_COLUMNS = ["before_label", "after_label", "change_label"]


def rank_teams(mart: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Rank teams within each group by the unweighted mean of their sponsors' price changes."""
    averages = mart.groupBy(*group_keys, "constructor").agg(
        count("price_change_pct").alias("n_changes"),
        avg("price_change_pct").alias("avg_variation"),
    )
    sort_order = [
        round_for_comparison("avg_variation").desc_nulls_last(),
        "constructor",
    ]
    return with_row_number(averages, group_keys, sort_order, "place")


def rank_sponsors(mart: DataFrame) -> DataFrame:
    """Rank each team's sponsors per race by descending price change and add a direction colour."""
    return with_direction(
        with_row_number(
            mart.select(*MART_KEY, *CLOSE_COLUMNS),
            SELECTION_KEYS,
            _sponsor_sort_order(),
            "place",
        )
    )


def with_direction(mart: DataFrame) -> DataFrame:
    return mart.withColumn("direction", direction("price_change_pct"))


def with_labels(mart: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the ticker's currency and display labels for both closes and the price change."""
    with_currency = skew_join(
        mart, get_ticker_currencies(prices).drop("n_currencies"), ["ticker"], "left"
    )
    return with_currency.withColumns(
        {
            "before_label": format_price("currency", "before_close"),
            "after_label": format_price("currency", "after_close"),
            "change_label": change_label("price_change_pct"),
        }
    )


def build_metric_tiles(
    mart: DataFrame, prices: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return each mart row's labels with its team's name and mean price change for that race."""
    averages = mart.groupBy(*TEAM_RACE_KEY).agg(
        avg("price_change_pct").alias("team_avg_variation")
    )
    labelled = with_labels(mart, prices)
    named_averages = with_display_name(averages, teams)
    tiles = HotKeys(mart, TEAM_RACE_KEY).join(labelled, named_averages)
    return tiles.select(
        *MART_KEY,
        "display_name",
        "best_position",
        "currency",
        *LABEL_COLUMNS,
        "team_avg_variation",
    )


def build_chart_bars(prices: DataFrame) -> DataFrame:
    """Return each price chart's bars, including race day, with day offsets and axis bounds."""
    return with_day_offsets(compacted(prices)).select(
        *HISTORY_KEY,
        "ticker_date",
        "ticker_open",
        "high",
        "low",
        "ticker_close",
        "volume",
        "day_offset",
        "first_date",
        "last_date",
    )


def get_team_options(mart: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the mart's distinct teams with their display names, numbered in id order."""
    named_teams = with_display_name(
        materialize(mart.select("constructor").distinct()), teams
    )
    return with_row_number(named_teams, [], ["constructor"], "place", "bigint")


def get_first_race_per_name(mart: DataFrame) -> DataFrame:
    """Return the earliest round and date for each team, season and race name."""
    return mart.groupBy(*SELECTION_KEYS).agg(
        F.min("round").alias("round"), F.min("race_date").alias("race_date")
    )


def get_race_options(mart: DataFrame) -> DataFrame:
    """Return the race names for each team and season, numbered in round order."""
    # Each partition holds at most one season's races. Team and season filters can be pushed down.
    season_window = Window.partitionBy(*TEAM_SEASON_KEY).orderBy(
        "round", asc_nulls_last("race_name")
    )
    return get_first_race_per_name(mart).withColumn(
        "place", row_number().over(season_window)
    )


def get_ticker_options(mart: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each team's distinct tickers across all races, with their currency."""
    team_tickers = materialize(mart.select("constructor", "ticker").distinct())
    return skew_join(team_tickers, get_ticker_currencies(prices), ["ticker"])


def get_selection_metrics(mart: DataFrame) -> DataFrame:
    """Return the earliest mart row's metrics for each team, season, race name and ticker."""
    keys = [*SELECTION_KEYS, "ticker"]
    earliest_rows = first_per_group(mart, keys, ["race_date", "round"])
    return earliest_rows.select(*keys, *CLOSE_COLUMNS, "best_position")


class RacePage(NamedTuple):
    """Dashboard tables for one team and race."""

    tiles: DataFrame
    chart: DataFrame
    sponsors: DataFrame
    race_averages: DataFrame
    season_averages: DataFrame


def build_race_page(
    mart: DataFrame,
    prices: DataFrame,
    teams: DataFrame,
    series: str,
    season: int,
    constructor: str,
    race_name: str,
    ticker: str | None = None,
) -> RacePage:
    """Build the dashboard tables for one selection, filtering before aggregation.

    ``ticker`` filters the tiles and the chart. A selection with no data returns empty tables.
    """
    season_rows = mart.filter((col("series") == series) & (col("season") == season))
    race_rows = season_rows.filter(col("race_name") == race_name)
    selected_rows = race_rows.filter(col("constructor") == constructor)
    ticker_filter = lit(True) if ticker is None else col("ticker") == ticker
    sponsor_prices = prices.filter(ticker_filter).join(
        selected_rows.select("ticker"), "ticker", "left_semi"
    )
    team_prices = sponsor_prices.filter(col("constructor") == constructor)
    chart_prices = team_prices.join(selected_rows, HISTORY_KEY, "left_semi")
    return RacePage(
        tiles=build_metric_tiles(selected_rows, sponsor_prices, teams)
        .filter(ticker_filter)
        .orderBy("ticker", "race_date"),
        chart=build_chart_bars(chart_prices).orderBy(*HISTORY_KEY, "ticker_date"),
        sponsors=rank_sponsors(selected_rows).orderBy("place"),
        race_averages=rank_teams(race_rows, RACE_NAME_KEYS).orderBy("place"),
        season_averages=rank_teams(season_rows, SEASON_KEY).orderBy("place"),
    )


def build_sponsor_charts(
    selected_rows: DataFrame, chart_prices: DataFrame, prices: DataFrame
) -> DataFrame:
    """Rank one selection's mart rows and join them to their price bars, without any writes.

    ``chart_prices`` only needs to cover the selection; currencies come from all of ``prices``.
    """
    rank = row_number().over(
        Window.partitionBy(*SELECTION_KEYS).orderBy(*_sponsor_sort_order())
    )
    ranked = selected_rows.withColumn("place", rank).join(
        get_ticker_currencies(prices), "ticker"
    )
    bar_columns = [
        "ticker_date",
        "ticker_open",
        "high",
        "low",
        "ticker_close",
        "volume",
    ]
    race_columns = ["series", "round", "race_date", "constructor"]
    return ranked.join(compacted(chart_prices).drop("currency"), HISTORY_KEY).select(
        *race_columns,
        "ticker",
        "place",
        "best_position",
        "currency",
        *CLOSE_COLUMNS,
        *bar_columns,
    )


def _sponsor_sort_order() -> list[Column | str]:
    return [
        round_for_comparison("price_change_pct").desc_nulls_last(),
        "ticker",
        "race_date",
        "round",
    ]
