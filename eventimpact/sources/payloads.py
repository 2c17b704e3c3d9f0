"""Validate and parse raw JSON responses from the racing API.

Bodies are parsed one level at a time, keeping array elements as JSON strings. An element of the
wrong type then produces nulls in its own row instead of nulling the whole array.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    exists,
    explode,
    expr,
    from_json,
    lower,
    regexp_replace,
    when,
    zeroifnull,
)

from eventimpact.errors import InvalidArgumentError
from eventimpact.functions.parsing import (
    prevent_filter_pushdown,
    parse_iso_date,
    parse_unsigned_int,
)
from eventimpact.operators.ordering import first_per_group
from eventimpact.operators.validation import first_failed_rule

ENDPOINTS = ("races", "results", "constructors")
REQUEST_KEYS = ["series", "endpoint", "season", "round"]

ENVELOPE_SCHEMA = (
    "MRData struct<RaceTable: struct<Races: array<string>>, "
    "ConstructorTable: struct<Constructors: array<string>>>"
)
RACE_SCHEMA = (
    "season string, round string, raceName string, date string, Results array<string>"
)
RESULT_SCHEMA = "position string, Driver struct<driverId: string>, Constructor struct<constructorId: string>"
TEAM_SCHEMA = "constructorId string, name string"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Spark round-trips decimals through a double, turning 1.50 into 1.5, so they are quoted before
# parsing. Group 1 consumes strings, integers and everything else up to the next decimal.
NEXT_DECIMAL_PATTERN = (
    r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|(?:0|-?[1-9][0-9]*+)(?![.eE]))*+)'
    r"(-?[0-9][0-9.eE+-]*+)"
)


def validate_payloads(payloads: DataFrame, as_of: date) -> DataFrame:
    """Lowercase the endpoint and add the parsed ``entries`` and a ``verdict`` (null if valid)."""
    body = regexp_replace("body", NEXT_DECIMAL_PATTERN, '$1"$2"')
    envelope = from_json(body, ENVELOPE_SCHEMA, STRICT_JSON_OPTIONS)["MRData"]
    entries = when(
        col("endpoint") == "constructors", envelope["ConstructorTable"]["Constructors"]
    ).otherwise(envelope["RaceTable"]["Races"])
    rejection_reason = first_failed_rule(
        {
            "bad_endpoint": ~col("endpoint").isin(*ENDPOINTS),
            "future_year": col("season") > as_of.year,
            "http_error": "http_status IS NULL OR http_status NOT BETWEEN 200 AND 299",
            # from_json ignores text after the closing brace; wrap the body in an array to catch it.
            "bad_body": "entries IS NULL OR NOT json_array_length('[' || body || ',0]') <=> 2",
        }
    )
    return (
        payloads.withColumn("endpoint", lower("endpoint"))
        .withColumn("entries", prevent_filter_pushdown(entries))
        .withColumn("verdict", rejection_reason)
    )


def get_rejected_payloads(validated: DataFrame) -> DataFrame:
    """Return the full responses that failed validation, with the reason in ``verdict``."""
    return validated.filter("verdict IS NOT NULL").drop("entries")


def newest_answers(answers: DataFrame) -> DataFrame:
    """Return the latest response per request, breaking ties by the highest ``payload_id``."""
    return first_per_group(
        answers, REQUEST_KEYS, [desc("fetched_at"), desc("payload_id")]
    )


def current_payloads(validated: DataFrame) -> DataFrame:
    """Return the latest valid response per request, even if a newer invalid one exists."""
    return newest_answers(validated.filter("verdict IS NULL").drop("verdict"))


def filter_payloads(
    payloads: DataFrame,
    season: int,
    endpoint: str,
    as_of: date,
    race_round: int | None = None,
) -> DataFrame:
    """Filter responses by endpoint, season and round. Omit the round for season-level responses."""
    if endpoint.lower() not in ENDPOINTS:
        raise InvalidArgumentError(
            f"endpoint must be one of {', '.join(ENDPOINTS)}, not {endpoint!r}"
        )
    if season > as_of.year:
        raise InvalidArgumentError(f"season {season} lies in the future")
    return payloads.filter(
        (lower("endpoint") == endpoint.lower())
        & (col("season") == season)
        & col("round").eqNullSafe(race_round)
    )


def parse_calendar_entries(responses: DataFrame) -> DataFrame:
    """Parse races from season calendar responses, dropping those with an invalid round or date."""
    entries = _parse_entries(
        responses.filter("endpoint = 'races' AND round IS NULL"), RACE_SCHEMA
    )
    races = entries.select(
        "payload_id",
        "fetched_at",
        "series",
        "season",
        parse_unsigned_int("entry.round").alias("round"),
        col("entry.raceName").alias("race_name"),
        parse_iso_date("entry.date").alias("race_date"),
    )
    return races.dropna(subset=["round", "race_date"])


def build_race_calendar(latest_responses: DataFrame, as_of: date) -> DataFrame:
    """Build each season's race calendar with a completed flag and the latest completed round."""
    # A season's races come from a single response, which bounds the window partition size.
    latest_round = expr("max(if(completed, round, 0))").over(
        Window.partitionBy("series", "season")
    )
    return (
        parse_calendar_entries(latest_responses)
        .drop("payload_id", "fetched_at")
        .withColumn("completed", col("race_date") <= as_of)
        .withColumn("latest_round", latest_round)
        .distinct()
    )


def get_latest_rounds(calendar: DataFrame) -> DataFrame:
    """Return each season's highest completed round, or 0 before its first race."""
    return calendar.select("series", "season", "latest_round").distinct()


def get_due_rounds(calendar: DataFrame) -> DataFrame:
    """Return the calendar rounds up to the latest completed one, including postponed rounds."""
    due_rounds = calendar.filter("round BETWEEN 1 AND latest_round")
    return due_rounds.select("series", "season", "round", "latest_round").distinct()


def parse_nested_results(responses: DataFrame) -> DataFrame:
    """Parse results responses into one row per race, with finisher JSON in the ``results`` array.

    ``asked_season`` and ``asked_round`` come from the request; the race fields are raw strings
    from the response body.
    """
    return _parse_entries(responses.filter("endpoint = 'results'"), RACE_SCHEMA).select(
        "payload_id",
        "series",
        col("season").alias("asked_season"),
        col("round").alias("asked_round"),
        "entry.season",
        "entry.round",
        col("entry.raceName").alias("race_name"),
        "entry.date",
        col("entry.Results").alias("results"),
    )


def has_finishers() -> Column:
    """Return a predicate that is true if a valid results response has at least one finisher."""

    def has_results(race: Column) -> Column:
        return zeroifnull(array_size(from_json(race, RACE_SCHEMA)["Results"])) > 0

    return exists("entries", has_results)


def get_due_responses(latest_responses: DataFrame, as_of: date) -> DataFrame:
    """Return results responses for rounds completed by ``as_of``, in seasons with a calendar."""
    return (
        latest_responses.filter("endpoint = 'results'")
        .join(
            get_latest_rounds(build_race_calendar(latest_responses, as_of)),
            ["series", "season"],
        )
        .filter("round BETWEEN 1 AND latest_round")
        .drop("latest_round")
    )


def explode_results(responses: DataFrame) -> DataFrame:
    """Explode results responses into one untyped row per race and finisher."""
    return (
        parse_nested_results(responses)
        .withColumn("result", explode("results"))
        .withColumn(
            "result", prevent_filter_pushdown(from_json("result", RESULT_SCHEMA))
        )
        .selectExpr(
            "*",
            "result.Driver.driverId AS driver",
            "result.Constructor.constructorId AS constructor",
            "result.position AS position",
        )
        .drop("results", "result")
    )


def get_completed_results(latest_responses: DataFrame, as_of: date) -> DataFrame:
    """Return the result rows for all rounds completed by ``as_of``."""
    return explode_results(get_due_responses(latest_responses, as_of))


def parse_season_teams(responses: DataFrame) -> DataFrame:
    """Parse each season's team IDs and names from the constructors responses."""
    entries = _parse_entries(
        responses.filter("endpoint = 'constructors' AND round IS NULL"), TEAM_SCHEMA
    )
    return (
        entries.groupBy(
            "series", "season", col("entry.constructorId").alias("constructor")
        )
        .agg(F.min("entry.name").alias("feed_name"))
        .filter("constructor IS NOT NULL")
    )


def _parse_entries(payloads: DataFrame, schema: str) -> DataFrame:
    exploded = payloads.withColumn("text", explode("entries")).drop("entries")
    return exploded.withColumn(
        "entry", prevent_filter_pushdown(from_json("text", schema))
    ).drop("text")
