"""Pre- and post-race closes and the season overview, built from price and result streams."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, try_divide

from eventimpact.models.keys import (
    HISTORY_KEY,
    ROUND_KEY,
    SEASON_KEY,
    TEAM_DATE_KEY,
    TEAM_SEASON_KEY,
)
from eventimpact.models.mart import (
    TWO_SIDED_CONDITION,
    best_positions,
    get_history_closes,
    join_finishes,
)
from eventimpact.models.staging import stage_prices, stage_results
from eventimpact.models.tables import race_month
from eventimpact.operators.joins import HotKeys
from eventimpact.scratch import run_concurrently, materialize
from eventimpact.store import Transaction, Table
from eventimpact.streaming.merging import (
    fold_into,
    read_merged_rows,
    upsert_versioned_rows,
    define_versioned_table,
)


def _merge_nearest_closes(closes: DataFrame) -> DataFrame:
    """Unpivot and merge closes as bars, since each pair summarizes its history's bars so far."""
    unpivoted = expr("stack(2, before_date, before_close, after_date, after_close)")
    return get_history_closes(
        closes.select(*HISTORY_KEY, unpivoted.alias("ticker_date", "ticker_close"))
    )


EVENT_CLOSES = Table(
    "event_closes",
    "ticker string, constructor string, race_date date, before_date date, before_close double, "
    "after_date date, after_close double, price_change_pct double",
    race_month,
    key=(*TEAM_DATE_KEY, "ticker"),
    merge=_merge_nearest_closes,
)
SEASON_OVERVIEW = define_versioned_table(
    "season_overview",
    "series string, season int, constructor string, best_position int, n_changes bigint, "
    "avg_variation double",
    lambda: col("season"),
    key=["constructor", *SEASON_KEY],
)

# State tables for the overview. A race's prices and results may arrive arbitrarily far apart.
OVERVIEW_CLOSES = replace(EVENT_CLOSES, name="overview_closes")
OVERVIEW_FINISHES = Table(
    "overview_finishes",
    "series string, season int, round int, race_name string, race_date date, constructor string, "
    "best_position int",
    race_month,
    key=(*TEAM_DATE_KEY, *ROUND_KEY, "race_name"),
    merge=partial(best_positions, position="best_position"),
)
OVERVIEW_DAYS = define_versioned_table(
    "overview_days",
    "series string, season int, constructor string, race_date date, best_position int, "
    "n_changes bigint, total double",
    lambda: col("season"),
    key=[*TEAM_DATE_KEY, *SEASON_KEY],
)


def update_closes(
    draft: Transaction, raw_prices: DataFrame, table: Table = EVENT_CLOSES
) -> DataFrame:
    """Update each price history's closes with any bars closer to its race date."""
    return fold_into(
        draft, table, get_history_closes(stage_prices(raw_prices).accepted)
    )


def union_raw_streams(raw_results: DataFrame, raw_prices: DataFrame) -> DataFrame:
    """Union the two streams so that they advance independently under a single checkpoint."""
    results = raw_results.select(struct("*").alias("result"))
    prices = raw_prices.select(struct("*").alias("price"))
    return results.unionByName(prices, allowMissingColumns=True)


def update_overview(draft: Transaction, batch: DataFrame) -> None:
    """Apply a ``union_raw_streams`` batch: recompute the affected race days, then their seasons."""
    results = stage_results(
        batch.filter("result IS NOT NULL").select("result.*")
    ).accepted
    prices = batch.filter("price IS NOT NULL").select("price.*")
    new_finishes, new_closes = run_concurrently(
        draft.spark,
        partial(fold_into, draft, OVERVIEW_FINISHES, best_positions(results)),
        partial(update_closes, draft, prices, OVERVIEW_CLOSES),
    )
    affected_keys = new_finishes.select(TEAM_DATE_KEY).union(
        new_closes.select(TEAM_DATE_KEY)
    )
    finishes, closes = run_concurrently(
        draft.spark,
        lambda: read_merged_rows(draft, OVERVIEW_FINISHES, affected_keys),
        lambda: materialize(
            read_merged_rows(draft, OVERVIEW_CLOSES, affected_keys).filter(
                TWO_SIDED_CONDITION
            )
        ),
    )
    mart = join_finishes(closes, finishes, HotKeys(closes, ["constructor"]))
    daily_totals = mart.groupBy(*TEAM_SEASON_KEY, "race_date").agg(
        F.min("best_position").alias("best_position"),
        count("price_change_pct").alias("n_changes"),
        F.sum("price_change_pct").alias("total"),
    )
    affected_seasons = upsert_versioned_rows(draft, OVERVIEW_DAYS, daily_totals).select(
        TEAM_SEASON_KEY
    )
    overview = (
        read_merged_rows(draft, OVERVIEW_DAYS, affected_seasons)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.min("best_position").alias("best_position"),
            F.sum("n_changes").alias("n_changes"),
            try_divide(F.sum("total"), F.sum("n_changes")).alias("avg_variation"),
        )
    )
    upsert_versioned_rows(draft, SEASON_OVERVIEW, overview)
