"""Map the team ids used in results to the display names used in the sponsor list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from eventimpact.errors import UnknownTeamError
from eventimpact.operators.joins import skew_join
from eventimpact.operators.validation import MAX_ERROR_SAMPLES


def with_display_name(df: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``display_name``, falling back to the team id for unknown teams."""
    joined = skew_join(df, teams, ["constructor"], "left")
    display_name = coalesce("display_name", "constructor")
    return joined.select(*df.columns, display_name.alias("display_name"))


def filter_unknown_teams(df: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the rows whose team id is null or missing from the lookup."""
    return df.join(teams, "constructor", "left_anti").select(df.columns)


def require_known_teams(df: DataFrame, teams: DataFrame) -> None:
    """Raise ``UnknownTeamError`` with sample ids if any row's team is missing from the lookup."""
    unknown_teams = filter_unknown_teams(df.select("constructor").distinct(), teams)
    sample_ids = [
        repr(team_id)
        for (team_id,) in unknown_teams.orderBy("constructor").take(MAX_ERROR_SAMPLES)
    ]
    if sample_ids:
        raise UnknownTeamError(
            f"team ids without a display name include {', '.join(sample_ids)}"
        )
