"""Screen sponsors for podium reactions using rank tests with multiple-testing correction."""

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    least,
    pandas_udf,
    rank,
    sqrt,
    try_divide,
    zeroifnull,
)

from eventimpact.models.mart import PODIUM_CONDITION
from eventimpact.operators.ordering import with_row_number, with_running_max
from eventimpact.scratch import materialize

MIN_MOVES = 5


def screen_podium_moves(moves: DataFrame) -> DataFrame:
    """Run a two-sided Mann-Whitney U test of podium versus non-podium moves for each ticker.

    ``share_higher`` is the fraction of pairs in which the podium move is higher, counting ties as
    half. The p-value uses the tie-corrected normal approximation and is 1 if all moves are equal.
    """

    @pandas_udf("double")
    def two_sided_p_value(z: pd.Series) -> pd.Series:
        return (z.abs() / math.sqrt(2)).map(math.erfc)

    # One row per race date, so window partition size is bounded by the calendar.
    move_window = Window.partitionBy("ticker").orderBy("move_pct")
    min_rank = rank().over(move_window)
    max_rank = count("*").over(move_window)
    ranked = moves.where("best_position IS NOT NULL").select(
        "ticker",
        expr(PODIUM_CONDITION).alias("podium"),
        ((min_rank + max_rank) / 2).alias("place"),
        (max_rank - min_rank + 1).alias("n_tied"),
    )
    rank_sums = ranked.groupBy("ticker").agg(
        expr("count(*) AS n"),
        expr("count_if(podium) AS n_podium"),
        expr("count_if(NOT podium) AS n_other"),
        expr("sum(place) FILTER (WHERE podium) AS places"),
        expr("sum(n_tied * n_tied - 1) AS ties"),
    )
    u_stat = expr("places - n_podium * (n_podium + 1) / 2")
    n_pairs = expr("n_podium * n_other")
    variance = n_pairs / 12 * expr("n + 1 - ties / (n * (n - 1))")
    z = zeroifnull(try_divide(u_stat - n_pairs / 2, sqrt(variance)))
    test_results = rank_sums.where(least("n_podium", "n_other") >= MIN_MOVES).select(
        "ticker",
        "n_podium",
        "n_other",
        (u_stat / n_pairs).alias("share_higher"),
        two_sided_p_value(z).alias("p_value"),
    )
    return with_q_values(materialize(test_results), "ticker")


def with_q_values(test_results: DataFrame, key_col: str) -> DataFrame:
    """Add ``q_value``, the Benjamini-Hochberg adjustment of ``p_value`` across all rows."""
    ranked = with_row_number(
        test_results, [], ["p_value", key_col], "_number", "bigint"
    )
    scaled_p = col("p_value") * (test_results.count() / col("_number"))
    adjusted = with_running_max(
        materialize(ranked), [], [desc("_number")], -scaled_p, "_negated"
    )
    return adjusted.select(*test_results.columns, F.abs("_negated").alias("q_value"))
