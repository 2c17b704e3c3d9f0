"""Parse and validate the raw tables, and convert feed rows to the raw schemas."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from eventimpact.functions.parsing import (
    prevent_filter_pushdown,
    parse_iso_date,
    parse_unsigned_int,
)
from eventimpact.functions.prices import finite_or_null
from eventimpact.operators.validation import ValidationResult, split_by_rules


def stage_results(raw: DataFrame, *passthrough_cols: str) -> ValidationResult:
    """Parse and validate raw results, keeping any ``passthrough_cols``.

    A null position is valid, but rows with a non-numeric position such as 'R' are rejected.
    """
    parsed_fields = struct(
        parse_unsigned_int("season").alias("season"),
        parse_unsigned_int("round").alias("round"),
        parse_iso_date("date").alias("race_date"),
        parse_unsigned_int("position").alias("position"),
    )
    rules = {
        "bad_season": "typed.season IS NULL",
        "bad_round": "typed.round IS NULL",
        "bad_date": "typed.race_date IS NULL",
        "bad_position": "typed.position IS NULL AND position IS NOT NULL",
    }
    typed = raw.withColumn("typed", prevent_filter_pushdown(parsed_fields))
    accepted, rejected = split_by_rules(typed, rules, raw.columns)
    staged = accepted.select(
        "series",
        "typed.season",
        "typed.round",
        "race_name",
        "typed.race_date",
        "driver",
        "constructor",
        "typed.position",
        *passthrough_cols,
    )
    return ValidationResult(staged, rejected)


def stage_prices(raw: DataFrame) -> ValidationResult:
    """Parse and validate raw prices. Timestamps are exchange-local and need no time zone conversion."""
    typed = raw.withColumn(
        "_race_date", prevent_filter_pushdown(parse_iso_date("race_date"))
    )
    accepted, rejected = split_by_rules(
        typed, {"bad_race_date": "_race_date IS NULL"}, raw.columns
    )
    staged = accepted.select(
        "ticker",
        "constructor",
        col("_race_date").alias("race_date"),
        col("date").cast("date").alias("ticker_date"),
        "currency",
        finite_or_null("open").alias("ticker_open"),
        finite_or_null("close").alias("ticker_close"),
        finite_or_null("high").alias("high"),
        finite_or_null("low").alias("low"),
        "volume",
    )
    return ValidationResult(staged, rejected)


def to_raw_results(feed_results: DataFrame, loaded_on: date) -> DataFrame:
    """Add the load date to flattened results."""
    return feed_results.withColumn("loaded_on", lit(loaded_on))


def to_raw_prices(window_bars: DataFrame) -> DataFrame:
    """Convert window bars to the raw schema: race date as a string, bar date as local midnight."""
    return window_bars.withColumns(
        {
            "race_date": col("race_date").cast("string"),
            "ticker_date": col("ticker_date").cast("timestamp_ntz"),
        }
    ).withColumnRenamed("ticker_date", "date")


def to_window_bars(raw_prices: DataFrame) -> DataFrame:
    """Convert raw prices to window bars, the inverse of ``to_raw_prices``."""
    column_mapping = {"ticker_open": "open", "ticker_close": "close"}
    return stage_prices(raw_prices).accepted.withColumnsRenamed(column_mapping)


def to_legacy_prices(window_bars: DataFrame) -> DataFrame:
    """Convert window bars to the legacy schema, which has no race date or currency.

    A bar that falls in two windows produces duplicate rows.
    """
    return window_bars.drop("race_date", "currency").withColumnRenamed(
        "ticker_date", "date"
    )
