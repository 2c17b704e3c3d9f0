"""One-pass summaries of bounded size: quantiles, distinct counts and the most frequent tickers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from eventimpact.functions.dates import month_start
from eventimpact.models.mart import filter_non_null_changes
from eventimpact.store import Table

PERCENTILES = [1, 5, 25, 50, 75, 95, 99]
# The rank error of an estimated quantile is at most 1/10,000 of the row count.
QUANTILE_ACCURACY = 10_000
# 2^14 buckets: about 8 KB per sketch and a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14
HEAVY_HITTER_FRACTION = 0.004

MONTH_SKETCHES = Table(
    "month_sketches",
    "month date, n_rows bigint, ticker_sketch binary, bar_sketch binary",
)


def estimate_season_quantiles(mart: DataFrame) -> DataFrame:
    """Estimate percentiles of each season's price changes. Each estimate is an observed value."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    season_quantiles = (
        filter_non_null_changes(mart)
        .groupBy("season")
        .agg(
            count("*").alias("n_changes"),
            percentile_approx("price_change_pct", fractions, QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
    )
    return (
        season_quantiles.withColumn("percentile", lit(PERCENTILES))
        .selectExpr("season", "n_changes", "inline(arrays_zip(percentile, estimate))")
        .select("season", "percentile", "n_changes", "estimate")
    )


def month_sketches(prices: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of tickers and daily bars per race month."""
    return prices.groupBy(month_start("race_date").alias("month")).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(xxhash64("ticker"), SKETCH_LG_CONFIG_K).alias("ticker_sketch"),
        hll_sketch_agg(xxhash64("ticker", "ticker_date"), SKETCH_LG_CONFIG_K).alias(
            "bar_sketch"
        ),
    )


def estimate_period_coverage(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct counts per month, per year and for 'all'."""
    periods = expr(
        "array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')"
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("ticker_sketch")).alias("n_tickers"),
            hll_sketch_estimate(hll_union_agg("bar_sketch")).alias("n_bars"),
        )
    )


def find_frequent_tickers(
    raw_prices: DataFrame, min_fraction: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Return the tickers that each account for at least ``min_fraction`` of the rows.

    The counts are exact: the total comes from Parquet metadata, and ticker counts are partially
    aggregated before the shuffle, which costs no more than a sketch would.
    """
    total_rows = raw_prices.count()
    return (
        raw_prices.groupBy("ticker")
        .agg(
            count("*").alias("n_rows"),
            lit(total_rows).cast("bigint").alias("total_rows"),
        )
        .filter(col("n_rows") >= min_fraction * total_rows)
    )
