"""Apply the change log of upserts and deletes to the sponsor list and track its history."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    expr,
    lag,
    lead,
    lit,
    zeroifnull,
)

from eventimpact.models.mart import CLOSE_COLUMNS, TWO_SIDED_CONDITION, with_feed_closes
from eventimpact.models.requests import (
    SPONSORSHIP_KEYS,
    find_skewed_teams,
    build_team_windows,
    with_event_window,
)
from eventimpact.models.tables import MERGED_SPONSORS
from eventimpact.operators.ordering import first_per_group
from eventimpact.operators.validation import ValidationResult, split_by_rules
from eventimpact.scratch import run_concurrently, materialize
from eventimpact.sources.schemas import SOURCE_SCHEMAS
from eventimpact.store import Store, Table

# Sentinel start date for sponsorships in the base list, whose actual start is unknown.
DEFAULT_VALID_FROM = date(1900, 1, 1)

REJECTED_EDITS = Table(
    "rejected_sponsor_edits", f"{SOURCE_SCHEMAS['sponsor_edits']}, reason string"
)
SPONSORSHIP_PERIODS = Table(
    "sponsorship_periods",
    "constructor string, yfinance_ticker string, valid_from date, valid_to date",
)


def validate_edits(edits: DataFrame) -> ValidationResult:
    """Split the change log into accepted and rejected edits."""
    rules = {
        "bad_kind": "edit_kind IS NULL OR edit_kind NOT IN ('upsert', 'delete')",
        "no_date": "effective_date IS NULL",
        "no_team": "constructor IS NULL",
        "no_symbol": "yfinance_ticker IS NULL",
    }
    return split_by_rules(edits, rules)


def apply_edits(sponsors: DataFrame, edits: DataFrame, as_of: date) -> DataFrame:
    """Return the sponsor list after applying the valid edits effective by ``as_of``.

    An edit replaces the whole row, so each sponsorship is deduplicated to its latest edit, or to
    its first row if it has no edits. Edited rows move to the end of the list in ``edit_id`` order.
    """
    effective_edits = validate_edits(edits).accepted.filter(
        col("effective_date") <= as_of
    )
    max_line_no = sponsors.agg(zeroifnull(F.max("line_no"))).scalar()
    versions = sponsors.dropna(subset=SPONSORSHIP_KEYS).unionByName(
        effective_edits.withColumn("line_no", max_line_no + 1 + col("edit_id")),
        allowMissingColumns=True,
    )
    latest_versions = first_per_group(
        versions,
        SPONSORSHIP_KEYS,
        [desc_nulls_last("effective_date"), desc("edit_id"), "line_no"],
    )
    return latest_versions.filter("NOT edit_kind <=> 'delete'").select(
        MERGED_SPONSORS.columns
    )


def merge_edits(
    store: Store, sponsors: DataFrame, edits: DataFrame, as_of: date
) -> None:
    """Write the merged sponsor list to the store and quarantine invalid edits."""
    merged = apply_edits(sponsors, edits, as_of)
    with store.update() as transaction:
        run_concurrently(
            store.spark,
            partial(transaction.replace, MERGED_SPONSORS, merged, clustered=True),
            partial(
                transaction.replace, REJECTED_EDITS, validate_edits(edits).rejected
            ),
        )


def build_active_periods(sponsors: DataFrame, edits: DataFrame) -> DataFrame:
    """Build each sponsorship's contiguous periods. ``valid_to`` is exclusive, or null if open."""
    baseline = sponsors.dropna(subset=SPONSORSHIP_KEYS).select(
        *SPONSORSHIP_KEYS, lit(DEFAULT_VALID_FROM).alias("effective_date")
    )
    events = validate_edits(edits).accepted.unionByName(
        baseline, allowMissingColumns=True
    )
    # Each day's last edit sets the status. A day with no edit is a baseline row, so it is active.
    daily_status = events.groupBy(
        *SPONSORSHIP_KEYS, col("effective_date").alias("valid_from")
    ).agg(expr("coalesce(max_by(edit_kind = 'upsert', edit_id), true) AS active"))
    date_window = Window.partitionBy(*SPONSORSHIP_KEYS).orderBy("valid_from")
    return (
        daily_status.withColumn("was_active", lag("active", 1, False).over(date_window))
        .filter("active != was_active")
        .withColumn("valid_to", lead("valid_from").over(date_window))
        .filter("active")
        .select(SPONSORSHIP_PERIODS.columns)
    )


def build_race_day_requests(
    team_race_dates: DataFrame, teams: DataFrame, periods: DataFrame
) -> DataFrame:
    """Build price requests for each team's sponsors as of the race date."""
    sponsorships = periods.withColumnsRenamed(
        dict(zip(SPONSORSHIP_KEYS, ["display_name", "ticker"]))
    )
    return (
        find_skewed_teams(sponsorships)
        .join(sponsorships, build_team_windows(team_race_dates, teams))
        .filter(
            "valid_from <= race_date AND (valid_to IS NULL OR race_date < valid_to)"
        )
        .drop("valid_from", "valid_to")
    )


def get_effective_edits(
    team_race_dates: DataFrame, teams: DataFrame, edits: DataFrame
) -> DataFrame:
    """Return the latest valid edit per team and ticker as of each race, with its event window."""
    accepted = validate_edits(edits).accepted
    daily_edits = first_per_group(
        accepted, [*SPONSORSHIP_KEYS, "effective_date"], [desc("edit_id")]
    )
    date_window = Window.partitionBy(*SPONSORSHIP_KEYS).orderBy("effective_date")
    validity_periods = daily_edits.select(
        *SPONSORSHIP_KEYS,
        "edit_id",
        "edit_kind",
        "currency",
        col("effective_date").alias("valid_from"),
        lead("effective_date").over(date_window).alias("valid_to"),
    )
    return build_race_day_requests(
        team_race_dates, teams, materialize(validity_periods)
    )


def build_change_windows(periods: DataFrame) -> DataFrame:
    """Build an event window for each known sponsorship 'start' and 'end', as for a race date."""
    changes = periods.selectExpr(
        "constructor",
        "yfinance_ticker AS ticker",
        "stack(2, 'start', valid_from, 'end', valid_to) AS (kind, race_date)",
    )
    return with_event_window(changes.filter(col("race_date") > DEFAULT_VALID_FROM))


def compute_moves_at_changes(changes: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the price change over each window from ``build_change_windows``, as for a race."""
    return (
        with_feed_closes(changes, bars)
        .filter(TWO_SIDED_CONDITION)
        .selectExpr(
            "constructor",
            "ticker",
            "kind",
            "race_date AS effective_date",
            *CLOSE_COLUMNS,
        )
    )
