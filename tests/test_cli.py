"""End-to-end CLI tests, from loading data to rendering the dashboard."""

import pyarrow.parquet as pq
import pytest

from eventimpact.cli import main
from eventimpact.dataset import Dataset
from eventimpact.reports.adhoc import run_sql
from eventimpact.reports.dashboard import build_race_page
from tests.builders import write_source_tables, make_stored_result, make_example_tables
from tests.support import to_sorted_rows


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cli")
    dataset = Dataset(
        spark,
        write_source_tables(base_dir / "feeds", **make_example_tables()),
        str(base_dir / "store"),
    )
    assert main(["load", "--mode", "full", *make_input_args(dataset)]) == 0
    return dataset


def make_input_args(dataset):
    return [
        "--data",
        dataset.data_dir,
        "--store",
        dataset.store_dir,
        "--as-of",
        "2026-04-01",
    ]


def test_list_prints_areas_and_query_names(capsys):
    assert main(["list"]) == 0
    assert {"plans", "full_reload", "stream_feed_outages"} <= set(
        capsys.readouterr().out.split()
    )


def test_query_reads_stored_mart(loaded, tmp_path):
    output_dir = str(tmp_path / "out")
    query_args = ["--where", "constructor=red", "--output", output_dir]
    assert (
        main(["run", "season_avg_variation", *make_input_args(loaded), *query_args])
        == 0
    )
    (red_row,) = pq.read_table(output_dir).to_pylist()
    assert (red_row["avg_variation"], red_row["place"]) == (-8.75, 2)


@pytest.mark.parametrize(
    "command, printed",
    [
        (
            [
                "sql",
                "SELECT * FROM missing_prices WHERE constructor = :t",
                "--value=t=blue",
            ],
            "GONE",
        ),
        (
            [
                "run",
                "scan_requested_prices",
                "--set=tickers=X,Y",
                "--set=end=2026-03-07",
            ],
            "no_data",
        ),
        (
            ["run", "sponsor_leaderboard", "--set=constructor=blue", "--where=place=3"],
            "ZERO",
        ),
        (["answers", "RESULTS", "2026", "2"], "MRData"),
        (
            ["page", "--series=cup", "--season=2026", "--team=red", "--race=King's GP"],
            "USD 120.00",
        ),
    ],
)
def test_commands_print_result_tables(loaded, capsys, command, printed):
    assert main([*command, *make_input_args(loaded)]) == 0
    assert printed in capsys.readouterr().out


def test_status_prints_row_counts(loaded, capsys):
    assert main(["status", "--store", loaded.store_dir]) == 0
    assert "ticker_variation 7 rows" in " ".join(capsys.readouterr().out.split())


def test_expected_errors_print_message_and_exit_nonzero(
    spark, tmp_path, store_dir, capsys
):
    data_dir = write_source_tables(
        tmp_path / "in", raw_race_results=[make_stored_result("a", "R")]
    )
    dataset = Dataset(spark, data_dir, store_dir)
    assert main(["transform", "--strict", *make_input_args(dataset)]) == 1
    assert main(["run", "no_such_query", *make_input_args(dataset)]) == 1
    stderr = capsys.readouterr().err
    assert "bad_position" in stderr and "no_such_query" in stderr


def test_bound_parameters_prevent_sql_injection(loaded):
    statement = "SELECT ticker FROM ticker_variation WHERE race_name = :name"
    assert to_sorted_rows(run_sql(loaded, statement, {"name": "King's GP"})) == [
        ("AAA",)
    ]
    # Simulate a SQL injection attempt.
    assert run_sql(loaded, statement, {"name": "x' OR '1'='1"}).isEmpty()


def test_race_page_charts_race_day_and_handles_ticker_without_data(loaded):
    page_args = (
        loaded.mart,
        loaded.prices,
        loaded.teams,
        "cup",
        2026,
        "red",
        "King's GP",
    )
    page = build_race_page(*page_args, "AAA")
    assert [(bar.day_offset, bar.ticker_close) for bar in page.chart.collect()] == [
        (-1, 120),
        (0, 999),
        (1, 90),
    ]
    assert page.tiles.first().change_label == "-25.00%"
    assert build_race_page(*page_args, "BOTH").tiles.isEmpty()
