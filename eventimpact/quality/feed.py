"""Data quality checks for the price feed."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    lead,
    row_number,
    sort_array,
    struct,
)

from eventimpact.functions.prices import finite_or_null
from eventimpact.models.keys import HISTORY_KEY, SPONSOR_EVENT_KEY, TEAM_DATE_KEY
from eventimpact.models.mart import get_history_closes
from eventimpact.models.requests import get_sponsor_events
from eventimpact.operators.joins import HotKeys, range_join, skew_join
from eventimpact.operators.validation import ValidationResult, split_by_rules
from eventimpact.scratch import run_concurrently, materialize
from eventimpact.sources.bars import BAR_KEYS, OHLC_COLUMNS, normalize_deliveries
from eventimpact.sources.schemas import SOURCE_SCHEMAS
from eventimpact.store import Store, Table

VALID_BARS = Table("passed_price_bars", SOURCE_SCHEMAS["price_bars"])
REJECTED_BARS = Table("rejected_price_bars", f"{VALID_BARS.schema}, reason string")

# A price that moves by this factor in one day and reverts the next is assumed to be a data error.
SPIKE_FACTOR = 4


def validate_deliveries(
    deliveries: DataFrame, exchanges: DataFrame
) -> ValidationResult:
    """Split price deliveries into valid and rejected rows."""
    # Safe to broadcast: one row per stock exchange, regardless of data volume.
    known_exchanges = broadcast(exchanges.selectExpr("exchange", "true AS listed"))
    rules = {
        "missing_price": greatest(
            *[finite_or_null(column).isNull() for column in OHLC_COLUMNS]
        ),
        "non_positive": "least(open, high, low, close) <= 0",
        "bad_range": "least(open, close) < low OR greatest(open, close) > high",
        "bad_volume": "volume IS NULL OR volume < 0",
        "unknown_exchange": "listed IS NULL",
    }
    joined = deliveries.join(known_exchanges, "exchange", "left")
    valid, rejected = split_by_rules(joined, rules, deliveries.columns)
    return ValidationResult(valid.select(deliveries.columns), rejected)


def quarantine_deliveries(
    store: Store, deliveries: DataFrame, exchanges: DataFrame
) -> DataFrame:
    """Write valid and rejected deliveries to separate tables and return the rejected rows."""
    valid, rejected = validate_deliveries(deliveries, exchanges)
    with store.update() as transaction:
        run_concurrently(
            store.spark,
            partial(transaction.replace, VALID_BARS, valid, clustered=True),
            partial(transaction.replace, REJECTED_BARS, rejected),
        )
    return transaction.read(REJECTED_BARS)


def detect_price_spikes(bars: DataFrame) -> DataFrame:
    """Find closes far above or below both adjacent closes, e.g. from a misplaced decimal point."""
    # One bar per ticker per day, so window partition size is bounded by the number of dates.
    ticker_window = Window.partitionBy("ticker").orderBy("ticker_date")
    return (
        bars.filter("close > 0")
        .select(
            *BAR_KEYS,
            "bar_id",
            lag("close").over(ticker_window).alias("previous_close"),
            "close",
            lead("close").over(ticker_window).alias("next_close"),
        )
        .dropna()
        .filter(
            f"close >= {SPIKE_FACTOR} * greatest(previous_close, next_close) "
            f"OR {SPIKE_FACTOR} * close <= least(previous_close, next_close)"
        )
    )


def find_restated_bars(deliveries: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Find bars whose close differs between the first and latest delivery."""
    version = struct("fetched_at", "bar_id", "close")
    return (
        normalize_deliveries(deliveries, exchanges)
        .groupBy(*BAR_KEYS)
        .agg(
            count("*").alias("n_deliveries"),
            F.min(version)["close"].alias("first_close"),
            F.max(version)["close"].alias("last_close"),
            F.max("fetched_at").alias("restated_at"),
        )
        .filter("NOT first_close <=> last_close")
    )


def compute_coverage_by_team(coverage: DataFrame) -> DataFrame:
    """Count sponsors with any bars and with both pre- and post-race bars, per team and race date."""
    return coverage.groupBy(*TEAM_DATE_KEY).agg(
        count("*").alias("n_requests"),
        count_if(col("n_bars") > 0).alias("n_covered"),
        count_if("two_sided").alias("n_two_sided"),
        F.sum("n_bars").alias("n_bars"),
    )


def find_gap_runs(bars: DataFrame) -> DataFrame:
    """Find runs of consecutive exchange trading days on which a ticker has no close.

    Each ticker's dates are collected into one array, bounded by the number of calendar days. Only
    gaps of more than one day are joined to the exchange's numbered trading days.
    """
    closes = bars.dropna(subset=["exchange", "close"])
    sorted_dates = sort_array(collect_list("ticker_date")).alias("days")
    ticker_dates = materialize(closes.groupBy("ticker", "exchange").agg(sorted_dates))
    exchange_window = Window.partitionBy("exchange").orderBy("day")
    trading_days = (
        ticker_dates.select("exchange", explode("days").alias("day"))
        .distinct()
        .select(
            "exchange",
            "day",
            row_number().over(exchange_window).alias("day_no"),
            lead("day").over(exchange_window).alias("next_day"),
            lag("day").over(exchange_window).alias("previous_day"),
        )
    )
    candidate_gaps = ticker_dates.selectExpr(
        "ticker",
        "exchange",
        "inline(transform(days, (day, i) -> struct(day AS stopped, get(days, i + 1) AS resumed)))",
    ).filter("datediff(resumed, stopped) > 1")
    start_lookup = trading_days.selectExpr(
        "exchange", "day AS stopped", "day_no AS stop_no", "next_day"
    )
    end_lookup = trading_days.selectExpr(
        "exchange", "day AS resumed", "day_no", "previous_day"
    )
    hot_exchanges = HotKeys(ticker_dates, ["exchange"])
    gaps_with_start = hot_exchanges.join(
        candidate_gaps, start_lookup, also_on=["stopped"]
    )
    return (
        hot_exchanges.join(gaps_with_start, end_lookup, also_on=["resumed"])
        .selectExpr(
            "ticker",
            "exchange",
            "next_day AS gap_start",
            "previous_day AS gap_end",
            "bigint(day_no - stop_no - 1) AS n_days",
        )
        .filter("n_days > 0")
    )


def find_shifted_closes(
    requests: DataFrame,
    local_bars: DataFrame,
    utc_bars: DataFrame,
    num_partitions: int | None = None,
) -> DataFrame:
    """Find requests whose pre- or post-race close differs between local and UTC bar dates."""
    bars = local_bars.selectExpr("*", "false AS in_utc").union(
        utc_bars.selectExpr("*", "true")
    )
    # A ticker's closes are the same for all its teams, so compute them once per race date.
    window_bars = range_join(
        get_sponsor_events(requests),
        bars,
        ["ticker"],
        "ticker_date",
        tasks=num_partitions,
    )
    closes = get_history_closes(window_bars, [*SPONSOR_EVENT_KEY, "in_utc"], "close")
    comparison = closes.groupBy(*SPONSOR_EVENT_KEY).agg(
        expr("max(before_close) FILTER (WHERE NOT in_utc) AS local_before"),
        expr("max(after_close) FILTER (WHERE NOT in_utc) AS local_after"),
        expr("max(before_close) FILTER (WHERE in_utc) AS utc_before"),
        expr("max(after_close) FILTER (WHERE in_utc) AS utc_after"),
    )
    mismatches = comparison.filter(
        "NOT (local_before <=> utc_before AND local_after <=> utc_after)"
    )
    return skew_join(requests.select(HISTORY_KEY), mismatches, SPONSOR_EVENT_KEY)
