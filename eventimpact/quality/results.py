"""Pre-load data quality checks for race results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, struct

from eventimpact.models.keys import ROUND_KEY
from eventimpact.models.teams import filter_unknown_teams
from eventimpact.operators.validation import first_failed_rule
from eventimpact.sources.payloads import (
    parse_calendar_entries,
    get_due_rounds,
    has_finishers,
)


def count_unknown_team_rows(
    stored_results: DataFrame, feed_results: DataFrame, teams: DataFrame
) -> DataFrame:
    """Count the stored and feed result rows for each null or unknown team id."""
    combined = stored_results.selectExpr(
        "'store' AS origin", "series", "constructor"
    ).union(feed_results.selectExpr("'feed' AS origin", "series", "constructor"))
    return filter_unknown_teams(
        combined.groupBy(*combined.columns).agg(count("*").alias("n_rows")), teams
    )


def find_missing_rounds(
    calendar: DataFrame, raw_payloads: DataFrame, current_payloads: DataFrame
) -> DataFrame:
    """Find due rounds without results: 'never_asked', 'empty' response or all attempts 'failed'."""
    attempts = (
        raw_payloads.filter("lower(endpoint) = 'results'")
        .groupBy(*ROUND_KEY)
        .agg(count("*").alias("n_attempts"))
    )
    responses = current_payloads.filter("endpoint = 'results'").select(
        *ROUND_KEY, has_finishers().alias("filled")
    )
    reason = first_failed_rule(
        {
            "never_asked": "n_attempts = 0",
            "failed": "filled IS NULL",
            "empty": "NOT filled",
        }
    )
    return (
        get_due_rounds(calendar)
        .join(attempts, ROUND_KEY, "left")
        .join(responses, ROUND_KEY, "left")
        .fillna(0, "n_attempts")
        .select(*ROUND_KEY, "n_attempts", reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def find_rescheduled_rounds(validated_payloads: DataFrame) -> DataFrame:
    """Find rounds whose race date differs between their earliest and latest calendar entries."""
    version = struct("fetched_at", "payload_id", "race_date")
    return (
        parse_calendar_entries(validated_payloads.filter("verdict IS NULL"))
        .groupBy(*ROUND_KEY)
        .agg(
            F.min(version)["race_date"].alias("first_date"),
            F.max(version)["race_date"].alias("race_date"),
        )
        .withColumn("days_moved", datediff("race_date", "first_date"))
        .filter("days_moved != 0")
    )
