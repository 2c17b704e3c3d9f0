"""Tests for load and repair jobs: stored output, idempotency and recovery from interruption."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from eventimpact.dataset import Dataset
from eventimpact.errors import RejectedRowsError, UnknownTeamError
from eventimpact.models import tables
from eventimpact.models.mart import build_mart
from eventimpact.models.queries import pending_rounds
from eventimpact.models.staging import stage_prices, stage_results
from eventimpact.plans import queries, upkeep
from eventimpact.plans.repairs import RESULT_CHANGES
from eventimpact.plans.weekly import MART_CHANGES
from eventimpact.quality.queries import team_name_strict
from eventimpact.store import Store
from tests.builders import (
    day,
    make_price_bar,
    utc_timestamp,
    write_source_tables,
    payload,
    race,
    make_races_body,
    make_results_payload,
    make_sponsor_row,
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

MART_CHECK_COLUMNS = [
    "constructor",
    "round",
    "best_position",
    "ticker",
    "before_close",
    "after_close",
]
EXPECTED_MART = [
    ("blue", 1, 1, "BOTH", 20, 20, 0),
    ("blue", 1, 1, "GAP", None, 8, None),
    ("blue", 1, 1, "ZERO", 0, 1, None),
    ("red", 1, 2, "AAA", 100, 110, 10),
    ("red", 1, 2, "BOTH", 20, 20, 0),
    ("red", 1, 2, "EDGE", 50, 40, -20),
    ("red", 2, 4, "AAA", 120, 90, -25),
]
LATER = utc_timestamp("2026-05-01")
OLD_PRICES = [
    make_stored_price("AAA", "red", "2025-06-08", f"2025-06-0{n}", n) for n in (6, 9)
]


@pytest.fixture
def feeds(tmp_path):
    return Path(write_source_tables(tmp_path / "feeds", **make_example_tables()))


@pytest.fixture
def run(spark, feeds, store_dir):
    return lambda query, **options: query(
        spark, str(feeds), store_dir=store_dir, **options
    )


@pytest.fixture
def store(spark, store_dir):
    return Store(spark, store_dir)


def collect_mart_rows(mart):
    return to_sorted_rows(mart.select(*MART_CHECK_COLUMNS, "price_change_pct"))


def assert_models_match_raw_tables(store):
    results = stage_results(store.read(tables.RAW_RESULTS)).accepted
    prices = stage_prices(store.read(tables.RAW_PRICES)).accepted
    assert_same_table(store.read(tables.STAGED_RESULTS), results)
    assert_same_table(store.read(tables.STAGED_PRICES), prices)
    assert_same_table(store.read(tables.MART), build_mart(results, prices))


def test_full_reload_overwrites_all_tables_and_reports_skipped_records(
    feeds, run, store
):
    finishers = [("r1", "red", "4"), ("r2", "red", "R"), ("x1", "stranger", "5")]
    write_source_tables(
        feeds,
        raw_race_results=[
            make_stored_result("red", "1"),
            make_stored_result("red", "1", "08 Jun 2025"),
        ],
        api_payloads=[
            make_results_payload(
                2, "2026-03-18", "King's GP", finishers, fetched_at=LATER
            ),
            payload("results", "<html>", 1, http_status=503, fetched_at=LATER),
        ],
    )
    run(queries.sink_overwrite)
    run(queries.ticker_variation)

    assert collect_mart_rows(run(queries.full_reload)) == EXPECTED_MART
    assert store.read(tables.RAW_PRICES).count() == 20
    assert (
        to_sorted_rows(store.read(tables.RAW_RESULTS).select("loaded_on"))
        == [(day("2026-09-27"),)] * 7
    )
    missing = store.read(tables.MISSING_PRICES).select(
        "ticker", "display_name", "end_date"
    )
    assert to_sorted_rows(missing) == [
        ("BOTH", "Red", day("2026-03-26")),
        ("FAR", "Red", day("2026-03-16")),
        ("GONE", "Blue", day("2026-03-16")),
    ]
    assert to_sorted_rows(store.read(tables.UNKNOWN_TEAMS)) == [
        ("stranger", day("2026-03-18"))
    ]
    rejected = store.read(tables.REJECTED_RESULTS).select("driver", "reason")
    assert to_sorted_rows(rejected) == [("r2", "bad_position")]
    quarantined = store.read(tables.REJECTED_PAYLOADS).select("body", "verdict")
    assert to_sorted_rows(quarantined) == [("<html>", "http_error")]


def test_full_reload_handles_min_and_max_sentinel_dates(feeds, run, store):
    races = [
        race(2, race_date, "GP", [("b1", "blue", "1")])
        for race_date in ("0001-01-01", "9999-12-31")
    ]
    write_source_tables(
        feeds,
        api_payloads=[payload("results", make_races_body(races), 2, fetched_at=LATER)],
    )
    assert collect_mart_rows(run(queries.full_reload)) == EXPECTED_MART[:-1]
    assert store.read(tables.MISSING_PRICES).count() == 2 + 2 * 4


def test_incremental_load_recovers_from_interruption_and_matches_full_reload(
    run, store, store_dir
):
    initial_mart = run(queries.incremental_load, as_of=day("2026-03-10"))
    assert collect_mart_rows(initial_mart) == EXPECTED_MART[:-1]

    with stopped_before_publishing():
        run(queries.incremental_load)
    assert collect_mart_rows(store.read(tables.MART)) == EXPECTED_MART[:-1]

    assert collect_mart_rows(run(queries.incremental_load)) == EXPECTED_MART
    for table in (tables.RAW_PRICES, tables.STAGED_PRICES):
        assert set(store.snapshot(1).folders(table)) < set(
            store.snapshot().folders(table)
        )
    assert_models_match_raw_tables(store)
    assert [store.read(t).count() for t in (tables.RAW_RESULTS, tables.RAW_PRICES)] == [
        5,
        20,
    ]
    assert store.read(tables.MISSING_PRICES).count() == 3

    files_before = set(Path(store_dir).rglob("*"))
    run(queries.incremental_load)
    assert set(Path(store_dir).rglob("*")) == files_before


def test_malformed_round_is_appended_once_without_rewriting_other_partitions(
    feeds, run, store
):
    malformed_race = race("R2", "2026-03-18", "King's GP", [("r1", "red", "4")])
    write_source_tables(
        feeds,
        api_payloads=[
            payload("results", make_races_body([malformed_race]), 2, fetched_at=LATER)
        ],
        raw_race_results=[make_stored_result("red", "1")],
        raw_ticker_data=OLD_PRICES,
    )
    run(queries.incremental_load, as_of=day("2026-01-01"))
    partitions_before = {
        t: store.snapshot().folders(t) for t in (tables.STAGED_PRICES, tables.MART)
    }
    run(queries.incremental_load)
    run(queries.incremental_load, as_of=day("2026-10-01"))
    assert store.read(tables.RAW_RESULTS).filter("round = 'R2'").count() == 1
    for table, partition_dirs in partitions_before.items():
        assert (
            partition_dirs
            and store.snapshot().folders(table, ["2025-06-01"]) == partition_dirs
        )


def test_reload_season_is_idempotent_and_preserves_other_seasons(feeds, run, store):
    stale_result = make_stored_result("red", "R", "2026-01-04", season=" 2026")
    prices = [
        make_stored_price("AAA", "red", "2026-01-04", "2026-01-05", 1),
        *OLD_PRICES,
    ]
    write_source_tables(
        feeds,
        raw_race_results=[make_stored_result("red", "1"), stale_result],
        raw_ticker_data=prices,
    )
    for _ in range(2):
        summary = run(queries.reload_season).select("season", "reloaded", "n_rows")
        assert to_sorted_rows(summary) == [(2025, False, 1), (2026, True, 7)]
        assert [
            store.read(t).count() for t in (tables.RAW_RESULTS, tables.RAW_PRICES)
        ] == [6, 22]
    assert_models_match_raw_tables(store)


def test_reload_summary_does_not_reparse_payloads(run):
    summary = run(queries.reload_season)
    assert not any("api_payloads" in file for file in summary.inputFiles())
    assert to_sorted_rows(summary.select("season", "reloaded")) == [(2026, True)]
    preseason_summary = run(queries.reload_season, as_of=day("2026-01-01"))
    assert to_sorted_rows(preseason_summary.select("season", "reloaded")) == [
        (2026, False)
    ]


def test_imports_keep_existing_models_in_sync(spark, feeds, run, store, tmp_path):
    write_source_tables(
        feeds,
        raw_race_results=[make_stored_result("red", "1")],
        raw_ticker_data=OLD_PRICES,
    )
    assert run(queries.ticker_variation).count() == 1
    archive_dir = write_source_tables(
        tmp_path / "archive",
        raw_race_results=[make_stored_result("red", "2", "2024-05-05")],
    )
    queries.sink_overwrite(spark, archive_dir, store_dir=store.root.path)
    assert_models_match_raw_tables(store)

    run(queries.sink_append)
    assert [store.read(t).count() for t in (tables.STAGED_RESULTS, tables.MART)] == [
        2,
        1,
    ]


def test_missing_prices_are_backfilled_once(feeds, run, store):
    write_source_tables(
        feeds, raw_race_results=[make_stored_result("blue", "1", "2026-03-08")]
    )
    assert [run(queries.resume_stopped_load).count() for _ in range(2)] == [7, 0]
    assert to_sorted_rows(store.read(tables.MISSING_PRICES).select("ticker")) == [
        ("GONE",)
    ]
    assert_models_match_raw_tables(store)


def test_late_arriving_prices_are_upserted_by_trading_date(feeds, run, store):
    existing_prices = [
        make_stored_price("BOTH", "blue", " 2026-03-08", "2026-03-06T11:30", 99),
        make_stored_price("BOTH", "blue", "2026-03-08", "2026-03-06", 98),
        make_stored_price("DROPPED", "blue", "2026-03-08", "2026-03-06", 5),
    ]
    race_result = make_stored_result(
        "blue", "1", "2026-03-08", loaded_on=day("2026-03-15")
    )
    write_source_tables(
        feeds, raw_race_results=[race_result], raw_ticker_data=existing_prices
    )
    open_window_changes = run(queries.refresh_open_windows, as_of=day("2026-03-15"))
    outcome_counts = open_window_changes.groupBy("outcome").count()
    assert to_sorted_rows(outcome_counts) == [("inserted", 6), ("updated", 1)]
    assert store.read(tables.RAW_PRICES).count() == 8

    write_source_tables(feeds, price_bars=[make_price_bar("GONE", "2026-03-09", 3)])
    assert run(queries.refresh_open_windows).count() == 8
    rows_before = to_sorted_rows(store.read(tables.RAW_PRICES))
    assert (
        to_sorted_rows(run(queries.refresh_open_windows).select("outcome"))
        == [("updated",)] * 8
    )
    assert (
        to_sorted_rows(store.read(tables.RAW_PRICES)) == rows_before
        and len(rows_before) == 9
    )
    assert store.read(tables.MISSING_PRICES).isEmpty()
    assert collect_mart_rows(store.read(tables.MART)) == EXPECTED_MART[:3]

    write_source_tables(
        feeds,
        price_bars=[
            make_price_bar(
                "GONE", "2026-03-06", 2, fetched_at=utc_timestamp("2026-09-01")
            )
        ],
    )
    assert run(queries.refresh_open_windows).filter("outcome = 'inserted'").count() == 1
    assert ("blue", 1, 1, "GONE", 2, 3, 50) in collect_mart_rows(
        store.read(tables.MART)
    )


def test_price_upsert_does_not_shuffle_other_races_in_month_partition(
    spark, feeds, run, store
):
    unaffected_prices = [
        make_stored_price("AAA", "red", "2026-03-01", "2026-03-02", n)
        for n in range(5000)
    ]
    stale_price = make_stored_price("BOTH", "blue", "2026-03-08", "2026-03-06", 98)
    race_result = make_stored_result(
        "blue", "1", "2026-03-08", loaded_on=day("2026-03-15")
    )
    write_source_tables(
        feeds,
        raw_race_results=[race_result],
        raw_ticker_data=[stale_price, *unaffected_prices],
    )
    run(queries.sink_overwrite)
    with measured(spark) as metrics:
        assert (
            run(queries.refresh_open_windows).filter("outcome = 'updated'").count() == 1
        )
    assert metrics["shuffled"] < len(unaffected_prices)
    assert store.read(tables.RAW_PRICES).count() == len(unaffected_prices) + 7


def test_corrected_payload_loads_after_malformed_payload(feeds, run, store):
    body = make_races_body(
        [race("R2", "2026-03-18", "King's GP", [("r1", "red", "4")])]
    )
    write_source_tables(
        feeds, api_payloads=[payload("results", body, 2, fetched_at=LATER)]
    )
    assert collect_mart_rows(run(queries.incremental_load)) == EXPECTED_MART[:-1]
    assert [row["round"] for row in run(pending_rounds).collect()] == [2]

    corrected_payload = payload(
        "results", body.replace("R2", "2"), 2, fetched_at=utc_timestamp("2026-06-01")
    )
    write_source_tables(feeds, api_payloads=[corrected_payload])
    assert collect_mart_rows(run(queries.incremental_load)) == EXPECTED_MART
    assert run(pending_rounds).isEmpty()
    version_before = store.version
    run(queries.incremental_load)
    assert store.version == version_before


def test_corrections_are_merged_and_logged_once(feeds, run, store):
    run(queries.full_reload, as_of=day("2026-03-20"))
    corrected_finishers = [
        ("r1", "red", "1"),
        ("r2", "red", "2"),
        ("b1", "blue", "D"),
        ("n1", "green", None),
    ]
    correction = make_results_payload(
        1, "2026-03-08", "Alpha GP", corrected_finishers, fetched_at=LATER
    )
    write_source_tables(feeds, api_payloads=[correction])
    assert to_sorted_rows(
        run(queries.merge_result_corrections).drop("series", "season", "round")
    ) == [
        ("b1", 1, None, "removed"),
        ("g1", 3, None, "removed"),
        ("n1", None, None, "added"),
        ("r1", 10, 1, "moved"),
    ]
    assert run(queries.merge_result_corrections).isEmpty()
    assert store.read(RESULT_CHANGES).count() == 4
    assert (
        to_sorted_rows(store.read(tables.RAW_RESULTS).select("loaded_on"))
        == [(day("2026-03-20"),)] * 5
    )
    assert_models_match_raw_tables(store)


def test_weekly_update_logs_each_mart_change_once(feeds, run, store):
    # The feed has since corrected red's win to second place and no longer lists "ghost".
    race_fields = {"race_date": "2026-03-08", "season": "2026", "race_name": "Alpha GP"}
    teams = ["red", "ghost"]
    bars = [("2026-03-06", 100), ("2026-03-09", 105)]
    write_source_tables(
        feeds,
        raw_race_results=[
            make_stored_result(team, "1", **race_fields) for team in teams
        ],
        raw_ticker_data=[
            make_stored_price("AAA", t, "2026-03-08", *b) for t in teams for b in bars
        ],
    )
    changes = run(queries.weekly_store_update).drop(
        "series", "season", "race_name", "race_date"
    )
    assert to_sorted_rows(changes) == [
        (1, "blue", "BOTH", "inserted", None, 1, None, 0),
        (1, "blue", "GAP", "inserted", None, 1, None, None),
        (1, "blue", "ZERO", "inserted", None, 1, None, None),
        (1, "ghost", "AAA", "deleted", 1, None, 5, None),
        (1, "red", "AAA", "updated", 1, 2, 5, 10),
        (1, "red", "BOTH", "inserted", None, 2, None, 0),
        (1, "red", "EDGE", "inserted", None, 2, None, -20),
        (2, "red", "AAA", "inserted", None, 4, None, -25),
    ]
    assert run(queries.weekly_store_update).isEmpty()
    assert store.read(MART_CHANGES).count() == 8
    assert_models_match_raw_tables(store)


def test_sponsor_edits_are_applied_to_stored_races_once(feeds, run, store):
    change_log = [
        ("AAA", "delete", "03-08"),
        ("AAA", "upsert", "03-09"),
        ("GONE", "upsert", "03-01"),
    ]
    change_log += [
        ("EDGE", "delete", "03-01"),
        ("EDGE", "upsert", "03-01"),
        ("BOTH", "rename", "03-01"),
    ]
    edits = [
        make_sponsor_row(
            "Red",
            symbol,
            edit_id=n,
            edit_kind=edit_kind,
            effective_date=day(f"2026-{month_day}"),
        )
        for n, (symbol, edit_kind, month_day) in enumerate(change_log)
    ]
    existing_prices = [
        make_stored_price("AAA", "red", "2026-03-08", f"2026-03-0{n}", n)
        for n in (6, 9, 9)
    ]
    race_result = make_stored_result("red", "2", "2026-03-08")
    write_source_tables(
        feeds,
        sponsor_edits=edits * 2,
        raw_race_results=[race_result],
        raw_ticker_data=existing_prices,
    )
    assert to_sorted_rows(
        run(queries.restate_sponsor_changes).drop("constructor", "race_date")
    ) == [
        ("AAA", 0, "removed", 3, 50),
        ("EDGE", 4, "added", 2, -20),
    ]
    assert run(queries.restate_sponsor_changes).isEmpty()
    assert collect_mart_rows(store.read(tables.MART)) == [
        ("red", 1, 2, "EDGE", 50, 40, -20)
    ]
    assert to_sorted_rows(store.read(tables.MISSING_PRICES).select("ticker")) == [
        ("GONE",)
    ]


def test_strict_mode_fails_before_commit(feeds, run, store):
    unknown_team_payload = make_results_payload(
        2, "2026-03-18", "GP", [("x", "stranger", "1")], fetched_at=LATER
    )
    write_source_tables(
        feeds,
        api_payloads=[unknown_team_payload],
        raw_race_results=[make_stored_result("red", "3=")],
        raw_ticker_data=[
            make_stored_price("AAA", "red", "08 Jun 2025", "2025-06-06", 1)
        ],
    )
    for query, error_type, message_pattern in (
        (queries.full_reload, UnknownTeamError, "stranger"),
        (team_name_strict, UnknownTeamError, "stranger"),
        (queries.stg_race_results, RejectedRowsError, "3="),
        (queries.stg_ticker_data, RejectedRowsError, "08 Jun 2025"),
    ):
        with pytest.raises(error_type, match=message_pattern):
            run(query, strict=True)
    assert store.version == 0


def test_staging_accounts_for_all_rows_and_compaction_preserves_mart(
    spark, hostile_dir, hostile_tables, store
):
    options = {"store_dir": store.root.path}
    mart = queries.ticker_variation(spark, hostile_dir, **options)
    for raw_name, output_tables in (
        ("raw_race_results", (tables.STAGED_RESULTS, tables.REJECTED_RESULTS)),
        ("raw_ticker_data", (tables.STAGED_PRICES, tables.REJECTED_PRICES)),
    ):
        assert sum(store.read(table).count() for table in output_tables) == len(
            hostile_tables[raw_name]
        )

    n_staged = store.read(tables.STAGED_PRICES).count()
    compacted = queries.compact_ticker_data(spark, hostile_dir, **options)
    assert (
        store.read(upkeep.COMPACTION_REPORT).first().n_removed
        == n_staged - compacted.count()
        > 0
    )
    assert_same_table(build_mart(store.read(tables.STAGED_RESULTS), compacted), mart)
    assert upkeep.compact_prices(store, compacted) == 0


def test_export_is_sorted_within_and_across_files(
    spark, hostile_dir, store, as_on_a_cluster
):
    mart = Dataset(spark, hostile_dir).saved_mart
    upkeep.export_mart(store, mart.limit(1))
    season_dirs = sorted(Path(upkeep.export_mart(store, mart)).glob("season=*"))
    assert [season_dir.name for season_dir in season_dirs] == [
        "season=2025",
        "season=2026",
    ]
    for season_dir in season_dirs:
        files = sorted(season_dir.glob("*.parquet"))
        row_numbers = [
            n for file in files for n in pq.read_table(file)["row_no"].to_pylist()
        ]
        assert len(files) > 1 and row_numbers == list(range(1, len(row_numbers) + 1))
    assert store.read(upkeep.MART_EXPORT).count() == mart.count()


def test_current_payloads_are_partitioned_by_request_key(run, store):
    run(queries.select_payloads)
    (table_dir,) = store.snapshot().folders(upkeep.CURRENT_PAYLOADS)
    assert (
        pq.read_table(f"{table_dir}/endpoint=results/season=2026/round=2").num_rows == 1
    )
