"""Daily returns of every ticker and of the market."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, lag

from eventimpact.functions.prices import percent_change
from eventimpact.operators.medians import median_by
from eventimpact.scratch import materialize


def compute_ticker_returns(bars: DataFrame) -> DataFrame:
    """Compute each ticker's returns between consecutive positive closes, regardless of date gaps."""
    # A ticker has one bar per day, so partition size is bounded by the number of days.
    ticker_window = Window.partitionBy("ticker").orderBy("ticker_date")
    lagged = bars.filter("close > 0").select(
        "ticker",
        "ticker_date",
        lag("ticker_date").over(ticker_window).alias("previous_date"),
        lag("close").over(ticker_window).alias("previous_close"),
        "close",
    )
    return (
        lagged.filter("previous_date IS NOT NULL")
        .withColumn("return_pct", percent_change("previous_close", "close"))
        .drop("previous_close", "close")
    )


def with_market_return(returns: DataFrame) -> DataFrame:
    """Add ``market_pct``, the daily median return, which is robust to bad prices."""
    returns = materialize(returns)
    market_returns = median_by(returns, ["ticker_date"], "return_pct", "market_pct")
    # Small enough to broadcast: one row per calendar day.
    return returns.join(broadcast(market_returns), "ticker_date").select(
        *returns.columns, "market_pct"
    )
