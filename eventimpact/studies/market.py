"""Compare sponsors' daily returns around races with the market and with non-race days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_sub,
    expr,
    regr_slope,
    try_divide,
    when,
)

from eventimpact.functions.aggregates import has_multiple_values
from eventimpact.models.keys import SPONSOR_EVENT_KEY
from eventimpact.operators.asof import with_previous_event
from eventimpact.operators.joins import range_join

FIT_DAYS = 120
MIN_FIT_ROWS = 30


def fit_market_model(events: DataFrame, returns: DataFrame) -> DataFrame:
    """Fit a market model before each event window and sum the post-race abnormal returns.

    The cumulative residual can be derived from post-race sums, so one aggregation does both.
    """
    windows = events.withColumn("fit_start", date_sub("start_date", FIT_DAYS))
    event_returns = range_join(
        windows, returns, ["ticker"], "ticker_date", "fit_start", bucket_days=60
    )
    is_fit_day = expr("ticker_date < start_date")
    is_post_race = expr("ticker_date > race_date")
    stock_return = when(is_fit_day, col("return_pct"))
    market_return = when(is_fit_day, col("market_pct"))
    event_stats = event_returns.groupBy(*SPONSOR_EVENT_KEY).agg(
        count_if(is_fit_day).alias("n_fit"),
        avg(stock_return).alias("mean_return"),
        avg(market_return).alias("mean_market"),
        regr_slope(stock_return, market_return).alias("beta"),
        has_multiple_values(market_return).alias("market_varies"),
        count_if(is_post_race).alias("n_after"),
        F.sum(when(is_post_race, col("return_pct"))).alias("later_return"),
        F.sum(when(is_post_race, col("market_pct"))).alias("later_market"),
    )
    return (
        event_stats.filter(f"n_fit >= {MIN_FIT_ROWS} AND market_varies AND n_after > 0")
        .withColumn("alpha", expr("mean_return - beta * mean_market"))
        .withColumn(
            "abnormal_pct", expr("later_return - n_after * alpha - beta * later_market")
        )
        .select(*SPONSOR_EVENT_KEY, "n_fit", "alpha", "beta", "n_after", "abnormal_pct")
    )


def compare_race_day_returns(events: DataFrame, returns: DataFrame) -> DataFrame:
    """Run Welch's t-test per ticker, comparing returns that span a race with all other returns."""
    returns_with_race = with_previous_event(
        returns, events, ["ticker"], "ticker_date", "race_date"
    )
    samples = returns_with_race.selectExpr(
        "ticker",
        "if(race_date >= previous_date, return_pct, NULL) AS race",
        "if(race_date >= previous_date, NULL, return_pct) AS ordinary",
    )
    std_error = expr(
        "sqrt(var_samp(race) / count(race) + var_samp(ordinary) / count(ordinary))"
    )
    t_stat = try_divide(avg("race") - avg("ordinary"), std_error)
    return (
        samples.groupBy("ticker")
        .agg(
            count("race").alias("n_race"),
            count("ordinary").alias("n_ordinary"),
            avg("race").alias("avg_race"),
            avg("ordinary").alias("avg_ordinary"),
            when(
                has_multiple_values("race") | has_multiple_values("ordinary"), t_stat
            ).alias("t_stat"),
        )
        .filter("n_race >= 2 AND n_ordinary >= 2")
    )
