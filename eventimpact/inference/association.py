"""Correlation and regression between finishing position and share price change."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, covar_pop, expr, when

from eventimpact.functions.aggregates import correlation, has_multiple_values
from eventimpact.functions.prices import round_for_comparison
from eventimpact.models.keys import SEASON_KEY
from eventimpact.operators.joins import HotKeys
from eventimpact.operators.ordering import compute_mean_ranks
from eventimpact.scratch import run_concurrently

# Larger percent changes across a single race are treated as bad price data.
MAX_PLAUSIBLE_CHANGE_PCT = 50


def compute_finish_correlation(mart: DataFrame) -> DataFrame:
    """Correlate position with price change (Pearson and Spearman) per series and season."""
    df = mart.dropna(subset=["best_position", "price_change_pct"])
    df = df.withColumn("change", round_for_comparison("price_change_pct"))
    position_hot_keys, change_hot_keys, position_ranks, change_ranks = run_concurrently(
        mart.sparkSession,
        lambda: HotKeys(df, [*SEASON_KEY, "best_position"]),
        lambda: HotKeys(df, [*SEASON_KEY, "change"]),
        lambda: compute_mean_ranks(df, SEASON_KEY, "best_position", "position_rank"),
        lambda: compute_mean_ranks(df, SEASON_KEY, "change", "change_rank"),
    )
    ranked = change_hot_keys.join(
        position_hot_keys.join(df, position_ranks), change_ranks
    )
    has_enough_data = (count("*") >= 3) & has_multiple_values("change")
    return ranked.groupBy(*SEASON_KEY).agg(
        count("*").alias("n_rows"),
        when(has_enough_data, correlation("best_position", "price_change_pct")).alias(
            "pearson"
        ),
        when(has_enough_data, correlation("position_rank", "change_rank")).alias(
            "spearman"
        ),
    )


def fit_finish_regression(mart: DataFrame) -> DataFrame:
    """Fit a per-season OLS regression of price change on log position and a win indicator.

    The fit is solved from central moments, so it shuffles only one aggregation. Below, p is the log
    position, w the win indicator and y the change; pw is the covariance of p and w, and so on.
    """
    valid_df = mart.filter(
        f"best_position >= 1 AND abs(price_change_pct) <= {MAX_PLAUSIBLE_CHANGE_PCT}"
    )
    terms = valid_df.selectExpr(
        "season",
        "ln(best_position) AS p",
        "double(best_position = 1) AS w",
        "price_change_pct AS y",
    )
    moments = terms.groupBy("season").agg(
        count("*").alias("n_rows"),
        has_multiple_values(expr("if(w = 0, p, NULL)")).alias("losers_vary"),
        *[avg(name).alias(name) for name in "pwy"],
        *[
            covar_pop(*pair).alias(pair)
            for pair in ("pp", "pw", "ww", "py", "wy", "yy")
        ],
    )
    return (
        moments.filter("n_rows > 3 AND w > 0 AND losers_vary")
        .withColumn("det", expr("pp * ww - pw * pw"))
        .withColumn("slope_p", expr("(ww * py - pw * wy) / det"))
        .withColumn("slope_w", expr("(pp * wy - pw * py) / det"))
        .withColumn(
            "noise",
            expr("greatest(yy - slope_p * py - slope_w * wy, 0) / (n_rows - 3)"),
        )
        .selectExpr(
            "season",
            "n_rows",
            "noise",
            """stack(3,
                'intercept', y - slope_p * p - slope_w * w,
                    1 + (p * p * ww - 2 * p * w * pw + w * w * pp) / det,
                'log_position', slope_p, ww / det,
                'won', slope_w, pp / det
            ) AS (term, coefficient, leverage)""",
        )
        .withColumn("std_error", expr("sqrt(noise * leverage)"))
        .select("season", "term", "n_rows", "coefficient", "std_error")
    )
