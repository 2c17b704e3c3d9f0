"""Test the physical plan properties that determine how the main jobs scale."""

import re
from collections import Counter

import pytest

from eventimpact.dataset import Dataset
from eventimpact.models.histories import compacted, daily_closes, with_day_offsets
from eventimpact.quality.queries import trading_date_shift
from eventimpact.settings import ROWS_PER_SORT_KEY
from tests.builders import write_source_tables, make_stored_price, make_stored_result
from tests.support import assert_same_table, session_settings, run_reference_sql


@pytest.fixture
def data(spark, hostile_dir):
    return Dataset(spark, hostile_dir)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_scans_five_price_columns_once(data):
    (scan_columns,) = re.findall(
        r"FileScan parquet \[(ticker#.*?)\]", get_executed_plan(data.mart)
    )
    assert (
        re.sub(r"#\d+", "", scan_columns) == "ticker,constructor,race_date,date,close"
    )


def test_prices_are_partially_aggregated_before_first_shuffle(data):
    plan_lines = get_executed_plan(data.mart).splitlines()
    (scan_idx,) = [
        i for i, line in enumerate(plan_lines) if "FileScan parquet [ticker#" in line
    ]
    shuffle_idx = max(
        i for i in range(scan_idx) if "Exchange hashpartitioning" in plan_lines[i]
    )
    assert "ticker#" in plan_lines[shuffle_idx]
    assert "partial_max" in plan_lines[shuffle_idx + 1]


def test_race_dates_are_parsed_once_per_price_row(data):
    assert get_executed_plan(data.prices).count("try_cast(race_date") == 1


def test_bars_are_deduplicated_before_single_shuffle(data):
    _, pre_shuffle_plan = get_executed_plan(data.bars).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_history_join_spreads_skewed_team_across_partitions(
    spark, tmp_path, as_on_a_cluster
):
    days = ["2025-06-06", "2025-06-09"]
    prices = [
        make_stored_price(f"T{n}", "red", "2025-06-08", day, 1)
        for n in range(800)
        for day in days
    ]
    data_dir = write_source_tables(
        tmp_path,
        raw_race_results=[make_stored_result("red", "1")],
        raw_ticker_data=prices,
    )
    partition_ids = (
        Dataset(spark, data_dir).mart.selectExpr("spark_partition_id()").collect()
    )
    assert len(partition_ids) == 800 and max(Counter(partition_ids).values()) < 250


@pytest.mark.parametrize("table", ["window_bars", "coverage"])
def test_feed_is_filtered_by_requested_date_and_ticker_before_deduplication(
    data, table
):
    plan_lines = get_executed_plan(getattr(data, table)).splitlines()
    (scan_idx,) = [
        i for i, line in enumerate(plan_lines) if "FileScan parquet [bar_id" in line
    ]
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(bar_ts", plan_lines[scan_idx]
    )
    dedup_idx = max(i for i in range(scan_idx) if "WindowGroupLimit" in plan_lines[i])
    pre_dedup_plan = "".join(plan_lines[dedup_idx:scan_idx])
    assert re.search("BroadcastHashJoin.*ticker.*LeftSemi", pre_dedup_plan)
    assert "Exchange" not in pre_dedup_plan


def test_compaction_sorts_only_within_bounded_partitions(spark, tmp_path):
    prices = [
        make_stored_price(f"T{n}", "red", "2025-06-08", "2025-06-06", 1)
        for n in range(1000)
    ]
    with session_settings(spark, {ROWS_PER_SORT_KEY: "100"}):
        bars_df = compacted(
            Dataset(
                spark, write_source_tables(tmp_path, raw_ticker_data=prices * 2)
            ).prices
        )
    _, pre_shuffle_plan = get_executed_plan(bars_df).split("Exchange")
    assert "Sort" not in pre_shuffle_plan
    partition_ids = bars_df.selectExpr("spark_partition_id()").collect()
    assert len(partition_ids) == 1000 and max(Counter(partition_ids).values()) < 100


@pytest.mark.parametrize("one_per_day", [compacted, daily_closes])
def test_deduplication_and_day_offsets_share_one_shuffle(data, one_per_day):
    assert (
        get_executed_plan(with_day_offsets(one_per_day(data.prices))).count("Exchange")
        == 1
    )


def test_trading_date_shift_scales_shuffle_partitions_with_feed_size(
    spark, hostile_dir
):
    with session_settings(spark, {ROWS_PER_SORT_KEY: "40"}):
        shifted_df = trading_date_shift(spark, hostile_dir)
    date_shuffle_pattern = (
        r"Exchange hashpartitioning.*(?:ticker_date|_bucket)#.*?, (\d+)\), [A-Z]"
    )
    partition_counts = re.findall(date_shuffle_pattern, get_executed_plan(shifted_df))
    assert len(partition_counts) == 4 and min(map(int, partition_counts)) > 8
    assert_same_table(shifted_df, run_reference_sql("trading_date_shift", hostile_dir))
