"""Portfolio analysis of each team's sponsors: an equal-weighted index and return correlations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    dayofyear,
    expr,
    get,
    product,
    sort_array,
    struct,
    year,
)

from eventimpact.functions.aggregates import correlation
from eventimpact.models.requests import get_listed_tickers
from eventimpact.operators.joins import HotKeys, count_cooccurrences, skew_join
from eventimpact.scratch import materialize

MIN_COMMON_DAYS = 30
# Only used to size the salting of tickers that sponsor many teams; does not affect results.
TYPICAL_TRADING_DAYS = 250


def build_team_index(
    teams: DataFrame, sponsors: DataFrame, returns: DataFrame
) -> DataFrame:
    """Compound each team's equal-weighted daily sponsor return into an index with base 100."""
    sponsor_returns = skew_join(
        get_listed_tickers(sponsors), returns, ["ticker"], fan_out=TYPICAL_TRADING_DAYS
    )
    team_returns = sponsor_returns.groupBy("display_name", "ticker_date").agg(
        count("*").alias("n_tickers"), avg("return_pct").alias("return_pct")
    )
    # Each window partition has one row per day, so its size is bounded by the date range.
    cumulative_window = Window.partitionBy("constructor").orderBy("ticker_date")
    index_level = 100 * product(expr("1 + return_pct / 100")).over(cumulative_window)
    return team_returns.join(teams, "display_name").select(
        "constructor",
        "ticker_date",
        "n_tickers",
        "return_pct",
        index_level.alias("index_level"),
    )


def compute_return_correlations(sponsors: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute the daily return correlation for each pair of tickers that sponsor the same team.

    Returns are packed into one array per ticker and year, so each pair shuffles one row per year
    rather than per day. The arrays are only exploded inside the task that aggregates them.
    """
    yearly_returns = materialize(_collect_yearly_returns(returns))
    day_counts = yearly_returns.groupBy("ticker").agg(F.sum("n_days").alias("n_days"))
    # Only pair tickers with enough returns, so nearly every pair ends up in the output.
    eligible = day_counts.filter(col("n_days") >= MIN_COMMON_DAYS).select("ticker")
    eligible_sponsors = skew_join(get_listed_tickers(sponsors), eligible, ["ticker"])
    pairs = materialize(
        count_cooccurrences(eligible_sponsors, "display_name", "ticker")
    )

    def with_returns(df: DataFrame, side: str, extra_join_keys: list[str]) -> DataFrame:
        side_returns = yearly_returns.selectExpr(
            f"ticker AS ticker_{side}", "year", f"returns AS returns_{side}"
        )
        hot_tickers = HotKeys(pairs, [f"ticker_{side}"], TYPICAL_TRADING_DAYS)
        return hot_tickers.join(df, side_returns, also_on=extra_join_keys)

    return (
        with_returns(with_returns(pairs, "a", []), "b", ["year"])
        .selectExpr("*", "posexplode(returns_a) AS (day, a)")
        .withColumn("b", get("returns_b", "day"))
        .dropna(subset=["a", "b"])
        .groupBy("ticker_a", "ticker_b", col("n_shared").alias("n_teams"))
        .agg(count("*").alias("n_days"), correlation("a", "b").alias("correlation"))
        .filter(col("n_days") >= MIN_COMMON_DAYS)
    )


def _collect_yearly_returns(returns: DataFrame) -> DataFrame:
    """Build a ``returns`` array per ticker and year, indexed by day of year with nulls for gaps."""
    daily_returns = collect_list(
        struct(dayofyear("ticker_date").alias("day"), "return_pct")
    )
    # Pad the gap since the previous return with nulls so each return lands at its day's index.
    gap_days_sql = "step.day - coalesce(get(steps, i - 1).day, 0) - 1"
    pad_sql = f"(step, i) -> array_repeat(double(NULL), {gap_days_sql}) || array(step.return_pct)"
    return (
        returns.groupBy("ticker", year("ticker_date").alias("year"))
        .agg(count("*").alias("n_days"), sort_array(daily_returns).alias("steps"))
        .selectExpr(
            "ticker",
            "year",
            "n_days",
            f"flatten(transform(steps, {pad_sql})) AS returns",
        )
    )
