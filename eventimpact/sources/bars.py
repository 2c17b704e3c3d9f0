"""Deduplicate repeated and corrected price deliveries into one bar per ticker and trading day."""

from collections import defaultdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_seconds,
    when,
    xxhash64,
)

from eventimpact.functions.dates import SECONDS_PER_DAY, is_iana_timezone, utc_date
from eventimpact.functions.parsing import prevent_filter_pushdown
from eventimpact.functions.prices import finite_or_null
from eventimpact.operators.ordering import first_per_group

OHLC_COLUMNS = ["open", "high", "low", "close"]
BAR_KEYS = ["ticker", "ticker_date"]
BAR_VALUE_COLUMNS = ["bar_id", "exchange", *OHLC_COLUMNS, "volume"]
# Requested tickers are hashed into this many buckets to bound the broadcast size.
TICKER_HASH_BUCKETS = 1 << 20
MAX_SCAN_RANGES = 8


def normalize_deliveries(
    deliveries: DataFrame, exchanges: DataFrame | None
) -> DataFrame:
    """Add ``ticker_date`` in the exchange's time zone and replace non-finite prices with null.

    Monday's Tokyo bar has a Sunday timestamp in UTC, which would put it on race day. UTC is used
    only when the time zone is unknown, or for all rows if ``exchanges`` is None.
    """
    bar_ts = col("bar_ts")
    exchange = col("exchange")
    # Spark resolves a literal time zone once, but a time zone column once per row.
    local_times = [
        when(exchange.isin(exchange_names), from_utc_timestamp(bar_ts, timezone))
        for timezone, exchange_names in _group_exchanges_by_timezone(exchanges).items()
    ]
    ticker_date = utc_date(coalesce(*local_times, bar_ts))
    dated = deliveries.withColumn("ticker_date", prevent_filter_pushdown(ticker_date))
    return dated.withColumns(
        {column: finite_or_null(column) for column in OHLC_COLUMNS}
    )


def daily_bars(
    deliveries: DataFrame, exchanges: DataFrame | None, tasks: int | None = None
) -> DataFrame:
    """Return the latest delivery per ticker and trading day, taking all values from that row.

    If ``tasks`` is set, repartition first so that sorting runs only in that many tasks instead of
    in each input split.
    """
    normalized = normalize_deliveries(deliveries, exchanges)
    if tasks:
        normalized = normalized.repartition(tasks, *BAR_KEYS)
    newest_first = [desc("fetched_at"), desc("bar_id")]
    latest = first_per_group(normalized, BAR_KEYS, newest_first)
    return latest.select(*BAR_KEYS, *BAR_VALUE_COLUMNS)


def prefilter_deliveries(deliveries: DataFrame, windows: DataFrame) -> DataFrame:
    """Filter deliveries to ``windows`` (ticker, start_date, end_date), with a few false positives.

    Date ranges are pushed down to the file scan and tickers are matched against broadcast hashes,
    so irrelevant deliveries are dropped before date conversion or any shuffle.
    """
    epoch_days = windows.selectExpr(
        "unix_date(start_date) AS start", "unix_date(end_date) AS end"
    )
    # The calendar bounds the number of windows collected. One day of padding covers any UTC offset.
    ranges = [
        (start - 1, end + 1) for start, end in epoch_days.dropna().distinct().collect()
    ]
    date_filter = lit(False)
    for scan_range in _merge_scan_ranges(ranges):
        bounds = [timestamp_seconds(lit(day * SECONDS_PER_DAY)) for day in scan_range]
        date_filter |= col("bar_ts").between(*bounds)
    bucket = pmod(xxhash64("ticker"), TICKER_HASH_BUCKETS)
    buckets = broadcast(windows.select(bucket.alias("_slot")).distinct())
    return deliveries.filter(date_filter).join(
        buckets, bucket == col("_slot"), "left_semi"
    )


def get_requested_bars(
    deliveries: DataFrame,
    exchanges: DataFrame,
    tickers: DataFrame,
    start: date,
    end: date,
) -> DataFrame:
    """Return the daily bars for ``tickers`` in ``[start, end)``, with status 'ok'.

    A ticker with no bars gets one row of nulls with status 'no_data'.
    """
    requested = tickers.select("ticker").dropna().distinct()
    windows = requested.withColumns({"start_date": lit(start), "end_date": lit(end)})
    bars = daily_bars(prefilter_deliveries(deliveries, windows), exchanges)
    bars_in_range = bars.filter(
        (col("ticker_date") >= start) & (col("ticker_date") < end)
    )
    status = expr("if(ticker_date IS NULL, 'no_data', 'ok') AS status")
    return requested.join(bars_in_range, "ticker", "left").select(
        *BAR_KEYS, status, *OHLC_COLUMNS, "volume"
    )


def _merge_scan_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge ``ranges`` into at most ``MAX_SCAN_RANGES`` ranges, splitting at the widest gaps."""
    starts = sorted(start for start, _ in ranges)
    ends = sorted(end for _, end in ranges)
    gaps = [(end, start) for end, start in zip(ends, starts[1:]) if start > end]
    gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_SCAN_RANGES - 1])
    bounds = [*starts[:1], *[day for gap in gaps for day in gap], *ends[-1:]]
    return list(zip(bounds[::2], bounds[1::2]))


def _group_exchanges_by_timezone(exchanges: DataFrame | None) -> dict[str, list[str]]:
    """Group exchanges by IANA time zone. Safe to collect: the lookup has one row per exchange."""
    exchanges_by_timezone = defaultdict(list)
    if exchanges is not None:
        for row in exchanges.filter(is_iana_timezone(col("time_zone"))).collect():
            exchanges_by_timezone[row.time_zone].append(row.exchange)
    return exchanges_by_timezone
