"""Sponsor-level price move reports. A sponsor of multiple teams counts once per race date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    expr,
    median,
    product,
    try_divide,
    when,
    year,
)

from eventimpact.functions.aggregates import positive_fraction
from eventimpact.functions.dates import month_start
from eventimpact.functions.prices import round_for_comparison
from eventimpact.models.keys import SPONSOR_EVENT_KEY
from eventimpact.models.mart import filter_non_null_changes
from eventimpact.operators.medians import median_by
from eventimpact.operators.ordering import top_n_per_group

# Scale factor and standard threshold for the modified z-score (Iglewicz and Hoaglin, 1993).
MAD_SCALE_FACTOR = 0.6745
OUTLIER_SCORE_THRESHOLD = 3.5
MIN_MOVES = 8


def compute_race_moves(mart: DataFrame) -> DataFrame:
    """Compute the median move per ticker and race date, since stored bars may differ by team."""
    moves = median_by(
        filter_non_null_changes(mart),
        SPONSOR_EVENT_KEY,
        "price_change_pct",
        "move_pct",
        count_distinct("constructor").alias("n_teams"),
        F.min("best_position").alias("best_position"),
    )
    rounded_move = round_for_comparison("move_pct").alias("move_pct")
    return moves.select(*SPONSOR_EVENT_KEY, "n_teams", "best_position", rounded_move)


def build_scorecard(moves: DataFrame) -> DataFrame:
    """Aggregate moves by ticker and calendar year; ``growth`` is the compounded growth factor."""
    is_win = col("best_position") == 1
    return moves.groupBy("ticker", year("race_date").alias("race_year")).agg(
        F.count("*").alias("n_moves"),
        count_if(is_win).alias("n_wins"),
        avg("move_pct").alias("avg_move"),
        avg(when(is_win, col("move_pct"))).alias("avg_win_move"),
        positive_fraction("move_pct").alias("share_up"),
        product(expr("1 + move_pct / 100")).alias("growth"),
    )


def get_top_moves(moves: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` gains and top ``count`` losses for each month."""
    classified_moves = moves.filter("move_pct != 0").withColumns(
        {
            "race_month": month_start("race_date"),
            "side": expr("if(move_pct > 0, 'gain', 'loss')"),
        }
    )
    sort_order = [F.abs("move_pct").desc(), *SPONSOR_EVENT_KEY]
    top_moves = top_n_per_group(
        classified_moves, ["race_month", "side"], sort_order, count, "place"
    )
    return top_moves.select(
        "race_month", "side", "place", *SPONSOR_EVENT_KEY, "best_position", "move_pct"
    )


def detect_outliers(moves: DataFrame) -> DataFrame:
    """Find each ticker's outlier moves by modified z-score, using the median absolute deviation."""
    # One row per race date, so window partition size is bounded by the race calendar.
    ticker_window = Window.partitionBy("ticker")
    deviation = col("move_pct") - col("typical_move")
    return (
        moves.select(
            *SPONSOR_EVENT_KEY,
            "move_pct",
            median("move_pct").over(ticker_window).alias("typical_move"),
            F.count("*").over(ticker_window).alias("n_moves"),
        )
        .filter(col("n_moves") >= MIN_MOVES)
        .withColumn("spread", median(F.abs(deviation)).over(ticker_window))
        .withColumn("score", try_divide(MAD_SCALE_FACTOR * deviation, col("spread")))
        .filter(F.abs("score") > OUTLIER_SCORE_THRESHOLD)
        .drop("n_moves")
    )
