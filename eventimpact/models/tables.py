"""Definitions of a store's raw, staging, mart and load report tables.

All are partitioned by race month. Results and prices join on the race date, so each partition
of a derived table depends only on the same partition of the raw tables.
"""

from pyspark.sql import Column

from eventimpact.functions.dates import month_start
from eventimpact.functions.parsing import parse_iso_date
from eventimpact.sources.schemas import SOURCE_SCHEMAS
from eventimpact.store import Table


def race_month() -> Column:
    return month_start("race_date")


RAW_RESULTS = Table(
    "raw_race_results",
    SOURCE_SCHEMAS["raw_race_results"],
    lambda: month_start(parse_iso_date("date")),
)
RAW_PRICES = Table(
    "raw_ticker_data",
    SOURCE_SCHEMAS["raw_ticker_data"],
    lambda: month_start(parse_iso_date("race_date")),
)
STAGED_RESULTS = Table(
    "stg_race_results",
    "series string, season int, round int, race_name string, race_date date, driver string, "
    "constructor string, position int",
    race_month,
)
STAGED_PRICES = Table(
    "stg_ticker_data",
    "ticker string, constructor string, race_date date, ticker_date date, currency string, "
    "ticker_open double, ticker_close double, high double, low double, volume bigint",
    race_month,
)
MART = Table(
    "ticker_variation",
    "series string, season int, round int, race_name string, race_date date, constructor string, "
    "ticker string, best_position int, before_close double, after_close double, "
    "price_change_pct double",
    race_month,
)

REJECTED_RESULTS = Table(
    "rejected_race_results",
    f"{RAW_RESULTS.schema}, reason string",
    RAW_RESULTS.partition,
)
REJECTED_PRICES = Table(
    "rejected_ticker_data", f"{RAW_PRICES.schema}, reason string", RAW_PRICES.partition
)
REJECTED_PAYLOADS = Table(
    "rejected_payloads", f"{SOURCE_SCHEMAS['api_payloads']}, verdict string"
)
UNKNOWN_TEAMS = Table("unknown_teams", "constructor string, race_date date", race_month)
MISSING_PRICES = Table(
    "missing_prices",
    "ticker string, constructor string, race_date date, display_name string, start_date date, "
    "end_date date",
    race_month,
)
# API responses already loaded. One with an unparseable round does not advance its season's
# high-water mark, so only this table stops a replay from loading it again. A corrected response
# has a new id and is loaded.
LOADED_RESPONSES = Table(
    "loaded_answers", "payload_id bigint, series string, asked_season int"
)
# The sponsor list with its edits applied, for jobs configured to use it.
MERGED_SPONSORS = Table("sponsors", f"{SOURCE_SCHEMAS['sponsors']}, edit_id bigint")

# Streamed results with their source response, so the streaming load can retract them.
STREAMED_RESULTS = Table(
    "stream_results",
    f"payload_id bigint, asked_season int, {RAW_RESULTS.schema}",
    RAW_RESULTS.partition,
)

# Tables that a full load rebuilds from scratch.
LOADED_TABLES = (
    RAW_RESULTS,
    RAW_PRICES,
    STAGED_RESULTS,
    STAGED_PRICES,
    MART,
    REJECTED_RESULTS,
    REJECTED_PRICES,
    REJECTED_PAYLOADS,
    UNKNOWN_TEAMS,
    MISSING_PRICES,
    LOADED_RESPONSES,
)
