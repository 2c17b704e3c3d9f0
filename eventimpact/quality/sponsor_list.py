"""Data quality checks for the manually maintained sponsor list."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, explode, expr

from eventimpact.models.requests import SPONSORSHIP_KEYS
from eventimpact.operators.joins import HotKeys
from eventimpact.operators.validation import all_failed_rules, first_failed_rule

INACTIVITY_THRESHOLD = timedelta(days=30)


def find_line_issues(
    sponsors: DataFrame, teams: DataFrame, exchanges: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Validate the sponsor list and return one row per line and failed rule."""
    feed_tickers = deliveries.selectExpr(
        "ticker AS yfinance_ticker", "true AS has_bars"
    ).distinct()
    ticker_flags = (
        sponsors.filter("yfinance_ticker IS NOT NULL")
        .groupBy("yfinance_ticker")
        .agg(expr("min(currency) < max(currency) AS conflicting"))
        .join(feed_tickers, "yfinance_ticker", "left")
    )
    known_teams = teams.selectExpr(
        "display_name AS constructor", "true AS known_team"
    ).distinct()
    first_lines = sponsors.groupBy(*SPONSORSHIP_KEYS).agg(
        F.min("line_no").alias("line_no")
    )
    # Safe to broadcast: one row per stock exchange, regardless of data volume.
    known_exchanges = broadcast(exchanges.selectExpr("exchange", "true AS listed"))

    lines = HotKeys(sponsors, ["yfinance_ticker"]).join(sponsors, ticker_flags, "left")
    lines = (
        HotKeys(sponsors, ["constructor"])
        .join(lines, known_teams, "left")
        .join(known_exchanges, "exchange", "left")
        .join(first_lines.selectExpr("line_no", "true AS is_first"), "line_no", "left")
    )
    issues = all_failed_rules(
        {
            "unknown_team": "known_team IS NULL",
            "unknown_exchange": "listed IS NULL",
            "no_currency": "currency IS NULL",
            "no_symbol": "yfinance_ticker IS NULL",
            "repeated_pair": "is_first IS NULL AND constructor || yfinance_ticker IS NOT NULL",
            "currency_conflict": "conflicting",
            "no_bars": "has_bars IS NULL AND yfinance_ticker IS NOT NULL",
        }
    )
    return lines.select("line_no", explode(issues).alias("issue"))


def find_inactive_tickers(
    sponsors: DataFrame, bars: DataFrame, as_of: date
) -> DataFrame:
    """Find sponsor tickers with no positive close, either ever or in the last 30 days."""
    positive_closes = bars.filter("close > 0")
    last_trade_dates = positive_closes.groupBy("ticker").agg(
        F.max("ticker_date").alias("last_date")
    )
    status = first_failed_rule(
        {
            "never_traded": "last_date IS NULL",
            "stopped": col("last_date") < as_of - INACTIVITY_THRESHOLD,
        }
    )
    return (
        sponsors.filter("yfinance_ticker IS NOT NULL")
        .groupBy(col("yfinance_ticker").alias("ticker"))
        .agg(count_distinct("constructor").alias("n_teams"))
        .join(last_trade_dates, "ticker", "left")
        .select("ticker", "last_date", status.alias("status"), "n_teams")
        .filter("status IS NOT NULL")
    )
