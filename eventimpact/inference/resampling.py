"""Bootstrap intervals and permutation tests.

Spark aggregates and partitions the rows, and NumPy samples within each task. Every random generator
is seeded from its group key, so results are deterministic across partitionings and task retries.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_if,
    expr,
    pandas_udf,
    row_number,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    xxhash64,
)

from eventimpact.functions.aggregates import deterministic_mean, deterministic_sum
from eventimpact.models.keys import TEAM_SEASON_KEY
from eventimpact.models.mart import PODIUM_CONDITION, filter_non_null_changes
from eventimpact.operators.joins import SALT_COL, HotKeys
from eventimpact.scratch import materialize
from eventimpact.settings import get_shuffle_partitions

# Standard errors: 0.25 percentage points on the level of a 2.5% quantile, 0.011 on a p-value.
BOOTSTRAP_DRAWS = 4_000
NUM_PERMUTATIONS = 2_000
MIN_RACES = 5
TIE_TOLERANCE = 1e-9
# Rows per sampling block within a race. Not configurable, because it affects the random draws.
BLOCK_UNITS = 1_000

RACE_DAY_KEY = ["series", "race_date"]


def _seed_from_keys(*keys: str) -> Column:
    return shiftrightunsigned(xxhash64(*keys), 1).alias("seed")


def bootstrap_season_intervals(mart: DataFrame, level: float = 0.95) -> DataFrame:
    """Compute a percentile interval for each team's season average, resampling by race date."""
    tail_prob = (1 - level) / 2

    @pandas_udf("ci_low double, ci_high double")
    def bootstrap_ci(
        seeds: pd.Series, totals: pd.Series, counts: pd.Series
    ) -> pd.DataFrame:
        bounds = []
        for seed, total, count in zip(seeds, totals, counts):
            shape = (BOOTSTRAP_DRAWS, len(total))
            sample_idx = np.random.default_rng(seed).integers(len(total), size=shape)
            means = total[sample_idx].sum(axis=1) / count[sample_idx].sum(axis=1)
            bounds.append(
                np.quantile(means, [tail_prob, 1 - tail_prob], method="inverted_cdf")
            )
        return pd.DataFrame(bounds, columns=["ci_low", "ci_high"])

    date_totals = (
        filter_non_null_changes(mart)
        .groupBy(*TEAM_SEASON_KEY, "race_date")
        .agg(
            deterministic_sum(col("price_change_pct")).alias("total"),
            F.count("*").alias("count"),
        )
        .repartition(get_shuffle_partitions(mart.sparkSession), *TEAM_SEASON_KEY)
    )
    # One element per race date, so array size is bounded by the calendar.
    team_seasons = date_totals.groupBy(*TEAM_SEASON_KEY).agg(
        F.count("*").alias("n_races"),
        (deterministic_sum(col("total")) / F.sum("count")).alias("avg_variation"),
        sort_array(collect_list(struct("race_date", "total", "count"))).alias("dates"),
    )
    return (
        team_seasons.where(col("n_races") >= MIN_RACES)
        .withColumn(
            "interval",
            bootstrap_ci(
                _seed_from_keys(*TEAM_SEASON_KEY), "dates.total", "dates.count"
            ),
        )
        .select(*TEAM_SEASON_KEY, "n_races", "avg_variation", "interval.*")
    )


def run_podium_permutation_test(races: DataFrame) -> DataFrame:
    """Run a one-sided permutation test of podium versus non-podium means for each series.

    Podium labels are permuted within each race date. The difference in means increases with the
    sum over podium rows, so each permutation only needs that sum, sampled per race and totalled.
    """
    with_position = races.where("best_position IS NOT NULL")
    observations = materialize(
        with_position.withColumn("podium", expr(PODIUM_CONDITION))
    )
    blocks = (
        HotKeys(observations, RACE_DAY_KEY, part_rows=BLOCK_UNITS)
        .scatter(observations, by=["constructor"])
        .repartition(
            get_shuffle_partitions(races.sparkSession), *RACE_DAY_KEY, SALT_COL
        )
        .groupBy(*RACE_DAY_KEY, SALT_COL)
        .agg(
            sort_array(collect_list("race_avg")).alias("averages"),
            count_if("podium").alias("marks"),
        )
    )
    ordered_window = Window.partitionBy(*RACE_DAY_KEY).orderBy(SALT_COL)
    race_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_metadata = blocks.select(
        *RACE_DAY_KEY,
        SALT_COL,
        _seed_from_keys(*RACE_DAY_KEY),
        (row_number().over(ordered_window) - 1).alias("block"),
        collect_list(size("averages")).over(race_window).alias("sizes"),
        F.sum("marks").over(race_window).alias("race_marks"),
    )
    permuted_totals = (
        blocks.join(block_metadata.hint("shuffle_hash"), [*RACE_DAY_KEY, SALT_COL])
        .mapInPandas(_compute_permutation_sums, "series string, sums array<double>")
        .selectExpr("series", "posexplode(sums) AS (shuffle, total)")
        .groupBy("series", "shuffle")
        .agg(F.sum("total").alias("shuffled_total"))
    )
    podium_value = expr("if(podium, race_avg, NULL)")
    other_value = expr("if(podium, NULL, race_avg)")
    observed = observations.groupBy("series").agg(
        expr("count_if(podium) AS n_podium"),
        expr("count_if(NOT podium) AS n_other"),
        deterministic_sum(podium_value).alias("podium_total"),
        (deterministic_mean(podium_value) - deterministic_mean(other_value)).alias(
            "difference"
        ),
    )
    statistic_delta = expr(
        "(shuffled_total - podium_total) * (1 / n_podium + 1 / n_other)"
    )
    return (
        permuted_totals.join(observed.where("difference IS NOT NULL"), "series")
        .groupBy("series", "n_podium", "n_other", "difference")
        .agg(avg((statistic_delta >= -TIE_TOLERANCE).cast("double")).alias("p_value"))
    )


def _compute_permutation_sums(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for series, blocks in batch.groupby("series"):
            yield pd.DataFrame(
                [(series, sum(map(_compute_block_sums, blocks.itertuples())))]
            )


def _compute_block_sums(block: tuple) -> np.ndarray:
    """Sum the block's values that are assigned a podium label in each permutation.

    All blocks of a race sample the same allocation of podium labels to blocks, so the permutations
    are exactly uniform even though no task sees the whole race.
    """
    rng = np.random.default_rng(block.seed)
    n_podium = np.full(NUM_PERMUTATIONS, block.race_marks)
    sizes = block.sizes
    block_idx = block.block
    while len(sizes) > 1:
        mid = len(sizes) // 2
        n_left = rng.hypergeometric(sizes[:mid].sum(), sizes[mid:].sum(), n_podium)
        rng = rng.spawn(2)[int(block_idx >= mid)]
        if block_idx < mid:
            n_podium, sizes = n_left, sizes[:mid]
        else:
            n_podium = n_podium - n_left
            sizes = sizes[mid:]
            block_idx = block_idx - mid
    # Partial Fisher-Yates shuffle, vectorized across all permutations.
    values = np.tile(block.averages, (NUM_PERMUTATIONS, 1))
    perm_idx = np.arange(NUM_PERMUTATIONS)
    sums = np.zeros(NUM_PERMUTATIONS)
    for step in range(n_podium.max()):
        sample_idx = rng.integers(step, len(block.averages), NUM_PERMUTATIONS)
        sums += np.where(step < n_podium, values[perm_idx, sample_idx], 0)
        values[perm_idx, sample_idx] = values[:, step]
    return sums
