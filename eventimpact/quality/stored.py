"""Data quality checks for the stored prices and the mart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, size

from eventimpact.models.histories import compacted
from eventimpact.models.keys import HISTORY_KEY, HISTORY_BAR_KEY, TEAM_DATE_KEY
from eventimpact.models.mart import get_history_closes
from eventimpact.operators.joins import null_safe_join
from eventimpact.operators.validation import first_failed_rule


def find_excluded_histories(results: DataFrame, prices: DataFrame) -> DataFrame:
    """Find price histories that produce no price change in the mart, with the first failed rule."""
    histories = get_history_closes(
        prices, n_days=size(collect_set("ticker_date")).cast("bigint")
    )
    result_keys = results.selectExpr(*TEAM_DATE_KEY, "true AS raced").distinct()
    reason = first_failed_rule(
        {
            "no_result": "raced IS NULL",
            "no_before": "before_date IS NULL",
            "no_after": "after_date IS NULL",
            "null_close": "before_close IS NULL OR after_close IS NULL",
            "zero_before": "before_close = 0",
        }
    )
    joined = null_safe_join(histories, result_keys, TEAM_DATE_KEY, "left")
    return joined.select(*HISTORY_KEY, reason.alias("reason"), "n_days").filter(
        "reason IS NOT NULL"
    )


def reconcile_stored_prices(prices: DataFrame, window_bars: DataFrame) -> DataFrame:
    """Compare stored bars with feed bars for each team and race date present in both."""
    stored_bars = compacted(prices).selectExpr(
        *HISTORY_BAR_KEY,
        "struct(ticker_open AS open, ticker_close AS close, high, low, volume) AS stored",
    )
    feed_bars = window_bars.selectExpr(
        *HISTORY_BAR_KEY, "struct(open, close, high, low, volume) AS fed"
    )
    return (
        stored_bars.join(feed_bars, HISTORY_BAR_KEY, "full")
        .groupBy(*TEAM_DATE_KEY)
        .agg(
            expr("count_if(stored = fed) AS n_equal"),
            expr("count_if(stored != fed) AS n_different"),
            expr("count_if(fed IS NULL) AS n_store_only"),
            expr("count_if(stored IS NULL) AS n_feed_only"),
        )
        .filter("n_equal + n_different > 0 OR (n_store_only > 0 AND n_feed_only > 0)")
    )
