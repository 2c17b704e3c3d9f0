"""Matched controls: compare a sponsor's price change with that of a similar non-sponsor stock."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, date_add, explode, expr, lead, struct

from eventimpact.functions.prices import percent_change
from eventimpact.models.keys import SPONSOR_EVENT_KEY
from eventimpact.models.requests import MAX_WINDOW_CALENDAR_DAYS, with_event_window
from eventimpact.operators.ordering import nearest_join
from eventimpact.scratch import materialize


def filter_non_sponsors(df: DataFrame, sponsors: DataFrame) -> DataFrame:
    """Return the rows whose ticker is not in the sponsor list."""
    sponsor_tickers = sponsors.selectExpr("yfinance_ticker AS ticker").distinct()
    return df.join(sponsor_tickers, "ticker", "left_anti")


def compute_moves_across_races(race_dates: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute ``change_pct`` per ticker and race date from positive closes in the event window.

    A bar is the last pre-race bar only for dates up to the ticker's next bar, so it is joined on
    just those few dates. Exchange and volume come from that pre-race bar.
    """
    by_date = Window.partitionBy("ticker").orderBy("ticker_date")
    dated_close = struct(col("ticker_date").alias("day"), "close")
    with_next_closes = bars.filter("close > 0").withColumns(
        {
            "next": lead(dated_close).over(by_date),
            "second": lead(dated_close, 2).over(by_date),
        }
    )
    day_offsets = expr(
        f"sequence(1, least(datediff(next.day, ticker_date), {MAX_WINDOW_CALENDAR_DAYS}))"
    )
    # Small enough to broadcast: at most one row per calendar day.
    event_windows = broadcast(
        with_event_window(race_dates.select("race_date").distinct())
    )
    return (
        with_next_closes.filter("next IS NOT NULL")
        .withColumn("days_ahead", explode(day_offsets))
        .withColumn("race_date", date_add("ticker_date", "days_ahead"))
        .join(event_windows, "race_date")
        .withColumn("after", expr("if(next.day = race_date, second, next)"))
        .filter("start_date <= ticker_date AND after.day < end_date")
        .select(
            *SPONSOR_EVENT_KEY,
            "exchange",
            "volume",
            col("ticker_date").alias("before_date"),
            col("after.day").alias("after_date"),
            percent_change("close", "after.close").alias("change_pct"),
        )
    )


def match_control_moves(
    events: DataFrame, sponsors: DataFrame, bars: DataFrame
) -> DataFrame:
    """Match each event to the non-sponsor on the same exchange with the nearest pre-race volume."""
    moves = compute_moves_across_races(events, bars).drop("before_date", "after_date")
    moves = materialize(moves.dropna(subset=["exchange", "volume"]))
    treated = moves.join(events, SPONSOR_EVENT_KEY, "left_semi")
    matched = nearest_join(
        treated,
        filter_non_sponsors(moves, sponsors),
        ["race_date", "exchange"],
        "volume",
        "control",
    )
    return matched.selectExpr(
        *SPONSOR_EVENT_KEY,
        "control.ticker AS control_ticker",
        "change_pct AS sponsor_pct",
        "control.change_pct AS control_pct",
        "change_pct - control.change_pct AS excess_pct",
    )
