"""Test that streaming output matches batch output across input ordering, batching and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from eventimpact.dataset import Dataset
from eventimpact.errors import StoreMismatchError
from eventimpact.models import tables
from eventimpact.plans.queries import full_reload
from eventimpact.reports.adhoc import run_sql
from eventimpact.store import Transaction, Store
from eventimpact.streaming import queries
from eventimpact.streaming.bars import WEEKLY_CANDLES
from tests.builders import (
    make_arrow_table,
    make_calendar_payload,
    make_price_bar,
    utc_timestamp,
    write_source_tables,
    payload,
    race,
    make_results_payload,
    make_stored_price,
    make_stored_result,
    make_example_tables,
)
from tests.support import (
    assert_same_table,
    measured,
    to_sorted_rows,
    stopped_before_publishing,
)


def run_stream_in_batches(
    spark, query, streamed_tables, all_tables, source_dir, store_dir
):
    """Write the streamed tables in three random batches, restarting the query after each."""
    rng = random.Random(3)
    shuffled_tables = {
        name: rng.sample(all_tables[name], len(all_tables[name]))
        for name in streamed_tables
    }
    write_source_tables(
        source_dir,
        **{
            name: rows
            for name, rows in all_tables.items()
            if name not in streamed_tables
        },
    )
    for batch_index in range(3):
        data_dir = write_source_tables(
            source_dir,
            **{name: rows[batch_index::3] for name, rows in shuffled_tables.items()},
        )
        result_df = query(spark, data_dir, store_dir=store_dir)
    return result_df


def test_streaming_load_matches_full_reload(spark, hostile_tables, tmp_path, store_dir):
    query = queries.incremental_stream
    source_dir = tmp_path / "in"
    batch_dir = str(tmp_path / "batch")
    run_stream_in_batches(
        spark, query, ["api_payloads"], hostile_tables, source_dir, store_dir
    )
    full_reload(spark, str(source_dir), store_dir=batch_dir)
    for table in set(tables.LOADED_TABLES) - {tables.LOADED_RESPONSES}:
        assert_same_table(
            Store(spark, store_dir).read(table), Store(spark, batch_dir).read(table)
        )

    with pytest.raises(StoreMismatchError):
        full_reload(spark, str(source_dir), store_dir=store_dir)
    with pytest.raises(Exception, match="filled by batch loads"):
        queries.incremental_stream(spark, str(source_dir), store_dir=batch_dir)


def test_results_wait_for_calendar_and_corrections_retract_rows(
    spark, tmp_path, store_dir
):
    example_tables = make_example_tables()
    calendar, *results = example_tables.pop("api_payloads")
    write_source_tables(tmp_path / "feeds", **example_tables)

    def ingest_and_get_teams(*payloads):
        data_dir = write_source_tables(tmp_path / "feeds", api_payloads=list(payloads))
        mart_df = queries.incremental_stream(spark, data_dir, store_dir=store_dir)
        return to_sorted_rows(mart_df.select("round", "constructor").distinct())

    later = utc_timestamp("2026-05-01")
    earlier = utc_timestamp("2026-03-09")
    assert ingest_and_get_teams(*results) == []
    assert ingest_and_get_teams(calendar) == [(1, "blue"), (1, "red"), (2, "red")]
    assert ingest_and_get_teams(
        make_results_payload(
            1, "2026-03-08", "Alpha GP", [("b1", "blue", "1")], fetched_at=later
        ),
        make_results_payload(
            1, "2026-03-08", "Alpha GP", [("r1", "red", "1")], fetched_at=earlier
        ),
        make_calendar_payload(
            race(1, "2026-03-08"), race(2, "2026-12-01"), fetched_at=later
        ),
    ) == [(1, "blue")]
    stored_prices_df = Store(spark, store_dir).read(tables.RAW_PRICES)
    assert to_sorted_rows(stored_prices_df.groupBy("constructor").count()) == [
        ("blue", 7)
    ]


def test_counts_deliveries_exactly_once_on_crash_before_or_after_publish(
    spark, tmp_path, store_dir
):
    def ingest_bar(close):
        data_dir = write_source_tables(
            tmp_path / "feeds", price_bars=[make_price_bar("T", "2026-03-09", close)]
        )
        return queries.stream_bar_upsert(spark, data_dir, store_dir=store_dir)

    def publish_then_fail(txn, publish=Transaction.publish):
        publish(txn)
        raise RuntimeError("power cut")

    ingest_bar(1)
    with stopped_before_publishing():
        ingest_bar(2)
    with mock.patch.object(Transaction, "publish", publish_then_fail):
        with pytest.raises(Exception, match="power cut"):
            ingest_bar(3)
    assert to_sorted_rows(ingest_bar(4).select("close", "n_deliveries")) == [(4, 4)]


def count_rows_on_disk(store_dir):
    return sum(
        pq.read_metadata(file).num_rows for file in Path(store_dir).rglob("*.parquet")
    )


def test_late_bar_writes_only_affected_bar_and_candle(
    spark, tmp_path, store_dir, monkeypatch
):
    def ingest_and_count_by_high(*bars):
        data_dir = write_source_tables(tmp_path / "feeds", price_bars=list(bars))
        queries.stream_weekly_candles(spark, data_dir, store_dir=store_dir)
        statement = "SELECT high, count(*) FROM weekly_candles GROUP BY high"
        return to_sorted_rows(run_sql(Dataset(spark, data_dir, store_dir), statement))

    initial_bars = [
        make_price_bar(f"T{n}", f"2026-03-{day}", day)
        for n in range(50)
        for day in (10, 11)
    ]
    assert (ingest_and_count_by_high(*initial_bars), count_rows_on_disk(store_dir)) == (
        [(11, 50)],
        150,
    )
    assert ingest_and_count_by_high(make_price_bar("T7", "2026-03-11", 3)) == [
        (10, 1),
        (11, 49),
    ]
    assert count_rows_on_disk(store_dir) == 152

    monkeypatch.setattr("eventimpact.store.MAX_PARTITION_FOLDERS", 2)
    assert ingest_and_count_by_high(make_price_bar("T8", "2026-03-11", 3)) == [
        (10, 2),
        (11, 48),
    ]
    assert (
        Store(spark, store_dir).snapshot().read_unmerged(WEEKLY_CANDLES).count() == 51
    )


def test_bars_are_shuffled_once_for_upsert_and_once_for_candle_aggregation(
    spark, tmp_path, store_dir, as_on_a_cluster
):
    bars = [
        make_price_bar(f"T{n}", f"2026-03-{day}", day)
        for n in range(100)
        for day in range(16, 23)
    ]
    data_dir = write_source_tables(tmp_path / "feeds", price_bars=bars)
    with measured(spark) as metrics:
        candles_df = queries.stream_weekly_candles(spark, data_dir, store_dir=store_dir)
    assert metrics["shuffled"] < 3 * len(bars)
    assert to_sorted_rows(candles_df.select("close", "n_days")) == [(22, 7)] * 100


def test_late_price_writes_only_affected_leaderboard_rows(spark, tmp_path, store_dir):
    def ingest_and_count_by_average(**source_tables):
        data_dir = write_source_tables(tmp_path / "feeds", **source_tables)
        leaderboard_df = queries.stream_season_leaderboard(
            spark, data_dir, store_dir=store_dir
        )
        return to_sorted_rows(leaderboard_df.groupBy("avg_variation").count())

    teams = [f"team{n}" for n in range(20)]
    closes = {"2025-06-06": 4, "2025-06-10": 5}
    prices = [
        make_stored_price("T", team, "2025-06-08", *bar)
        for team in teams
        for bar in closes.items()
    ]
    results = [make_stored_result(team, "1") for team in teams]
    assert ingest_and_count_by_average(
        raw_race_results=results, raw_ticker_data=prices
    ) == [(25, 20)]
    initial_row_count = count_rows_on_disk(store_dir)
    late_price = make_stored_price("T", "team3", "2025-06-08", "2025-06-09", 2)
    assert ingest_and_count_by_average(raw_ticker_data=[late_price]) == [
        (-50, 1),
        (25, 19),
    ]
    assert count_rows_on_disk(store_dir) == initial_row_count + 3


def test_new_round_is_appended_to_month_partition(spark, tmp_path, store_dir):
    example_tables = make_example_tables()
    *initial_payloads, new_round_payload = example_tables.pop("api_payloads")
    for source_tables in (
        {"api_payloads": initial_payloads, **example_tables},
        {"api_payloads": [new_round_payload]},
    ):
        previous_snapshot = Store(spark, store_dir).snapshot()
        data_dir = write_source_tables(tmp_path / "feeds", **source_tables)
        mart_df = queries.incremental_stream(spark, data_dir, store_dir=store_dir)
    assert mart_df.count() == 7
    for table in previous_snapshot.tables():
        assert set(previous_snapshot.folders(table)) <= set(
            Store(spark, store_dir).snapshot().folders(table)
        )


def test_single_file_source_is_ingested_once_in_micro_batches(
    spark, tmp_path, store_dir
):
    def write_file_and_run(n_rows):
        rows = [make_price_bar("T", "2026-03-09", close) for close in range(n_rows)]
        pq.write_table(
            make_arrow_table("price_bars", rows), tmp_path / "price_bars.parquet"
        )
        return queries.stream_bar_upsert(spark, str(tmp_path), store_dir=store_dir)

    pq.write_table(make_arrow_table("exchanges", []), tmp_path / "exchanges.parquet")
    for _ in range(2):
        assert to_sorted_rows(
            write_file_and_run(900).select("close", "n_deliveries")
        ) == [(899, 900)]
        assert Store(spark, store_dir).snapshot().last_batch("daily_bars") == 2
    with pytest.raises(StoreMismatchError):
        write_file_and_run(901)


def test_running_stream_reads_prices_written_after_startup(spark, tmp_path, store_dir):
    example_tables = make_example_tables()
    store = Store(spark, store_dir)
    (calendar, *results), prices = example_tables.pop(
        "api_payloads"
    ), example_tables.pop("price_bars")
    data_dir = write_source_tables(
        tmp_path / "feeds", api_payloads=[calendar], **example_tables
    )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            queries.incremental_stream,
            spark,
            data_dir,
            every="1 second",
            store_dir=store_dir,
        )

        def wait_for_version(version):
            deadline = time.monotonic() + 300
            while (
                store.version < version
                and not future.done()
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)

        try:
            wait_for_version(1)
            write_source_tables(tmp_path / "feeds", price_bars=prices)
            write_source_tables(tmp_path / "feeds", api_payloads=results)
            wait_for_version(2)
        finally:
            for stream in spark.streams.active:
                stream.processAllAvailable()
                stream.stop()
    assert future.result().count() == 7


def test_rejects_store_with_committed_batches_but_no_checkpoint(
    spark, tmp_path, store_dir
):
    with Store(spark, store_dir).update() as txn:
        txn.record_batch("daily_bars", 5)
    with pytest.raises(StoreMismatchError):
        queries.stream_bar_upsert(
            spark, write_source_tables(tmp_path / "feeds"), store_dir=store_dir
        )
    assert not (Path(store_dir) / "_checkpoints").exists()


def test_late_failure_merges_outages_across_month_boundary(spark, tmp_path, store_dir):
    def ingest_and_get_failure_counts(*timestamps):
        failures = [
            payload("races", "", http_status=429, fetched_at=utc_timestamp(ts))
            for ts in timestamps
        ]
        data_dir = write_source_tables(tmp_path / "feeds", api_payloads=failures)
        outages_df = queries.stream_feed_outages(spark, data_dir, store_dir=store_dir)
        return [row.n_failures for row in outages_df.orderBy("first_at").collect()]

    assert ingest_and_get_failure_counts(
        "2026-03-31T23:20", "2026-04-01T00:20", "2026-04-01T00:50:01"
    ) == [1, 1, 1]
    assert ingest_and_get_failure_counts("2026-03-31T23:50") == [3, 1]


def test_late_failure_writes_only_affected_outage(
    spark, tmp_path, store_dir, monkeypatch
):
    def ingest_and_count_by_size(*timestamps):
        failures = [
            payload("races", "", http_status=429, fetched_at=utc_timestamp(ts))
            for ts in timestamps
        ]
        data_dir = write_source_tables(tmp_path / "feeds", api_payloads=failures)
        queries.stream_feed_outages(spark, data_dir, store_dir=store_dir)
        statement = (
            "SELECT n_failures, n_throttled, count(*) FROM feed_outages GROUP BY ALL"
        )
        return to_sorted_rows(run_sql(Dataset(spark, data_dir, store_dir), statement))

    initial_timestamps = [
        f"2026-03-{day}T12:{minute}" for day in range(10, 30) for minute in (10, 30)
    ]
    assert (
        ingest_and_count_by_size(*initial_timestamps),
        count_rows_on_disk(store_dir),
    ) == ([(2, 2, 20)], 20)
    assert ingest_and_count_by_size("2026-03-15T12:00") == [(2, 2, 19), (3, 3, 1)]
    assert count_rows_on_disk(store_dir) == 22

    monkeypatch.setattr("eventimpact.store.MAX_PARTITION_FOLDERS", 2)
    assert ingest_and_count_by_size("2026-03-15T12:20") == [(2, 2, 19), (4, 4, 1)]
