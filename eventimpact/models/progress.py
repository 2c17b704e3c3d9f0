"""Incremental load progress per season, derived from the stored results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.functions.parsing import parse_unsigned_int
from eventimpact.models.keys import ROUND_KEY, SEASON_KEY
from eventimpact.sources.payloads import get_due_rounds


def get_latest_loaded_rounds(raw_results: DataFrame) -> DataFrame:
    """Return the highest stored round per season, compared numerically so '10' follows '9'."""
    return (
        raw_results.groupBy("series", parse_unsigned_int("season").alias("season"))
        .agg(F.max(parse_unsigned_int("round")).alias("loaded_round"))
        .dropna(subset=["season", "loaded_round"])
    )


def filter_new_rounds(rounds: DataFrame, raw_results: DataFrame) -> DataFrame:
    """Add each season's high-water mark as ``loaded_round`` and keep only later rounds."""
    with_loaded_round = rounds.join(
        get_latest_loaded_rounds(raw_results), SEASON_KEY, "left"
    ).fillna(0, "loaded_round")
    return with_loaded_round.filter("round > loaded_round")


def get_rounds_to_load(calendar: DataFrame, raw_results: DataFrame) -> DataFrame:
    """Return the rounds that are due but not yet stored."""
    pending = filter_new_rounds(get_due_rounds(calendar), raw_results)
    return pending.select(*ROUND_KEY, "loaded_round", "latest_round")
