"""Tests for the named queries: documentation and handling of empty inputs."""

from pathlib import Path

import pytest

from eventimpact.catalog import get_named_queries, sql_definitions
from tests.builders import write_source_tables

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql_definitions()]

# These use a different code path when a key is skewed or a group spans multiple tasks.
SKEW_SENSITIVE_QUERIES = [
    "event_window_join",
    "price_coverage",
    "trading_date_shift",
    "race_analysis_report",
    "sponsor_leaderboard",
    "list_constructors",
    "variation_by_finish",
    "sponsor_list_audit",
    "shared_sponsor_rivals",
    "team_portfolio_index",
    "cosponsor_correlation",
    "matched_control_variation",
    "position_variation_correlation",
]
# One query per source table and read pattern.
END_TO_END_QUERIES = [
    "ticker_variation",
    "incremental_load",
    "select_payloads",
    "scan_sponsors",
    "point_in_time_variation",
    "abnormal_returns",
    "stream_season_leaderboard",
]
# These trigger Spark jobs for driver-side control flow, which must handle empty tables.
DRIVER_CONTROLLED_QUERIES = [
    "full_reload",
    "mart_by_round",
    "sponsor_network_components",
    "sponsor_centrality",
    "team_effects_net_of_dates",
    "team_race_page",
    "sponsor_discovery_screen",
    "direction_classifier",
    "reaction_clusters",
]


def test_every_query_is_documented():
    queries_md = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    for name, query in QUERIES.items():
        assert f"| `{name}` | {query.__doc__.splitlines()[0]} |" in queries_md


@pytest.mark.parametrize(
    "name",
    [
        pytest.param(
            n, marks=() if n in DRIVER_CONTROLLED_QUERIES else pytest.mark.slow
        )
        for n in QUERIES
    ],
)
def test_empty_inputs_return_no_rows(spark, tmp_path, name):
    assert QUERIES[name](spark, write_source_tables(tmp_path)).collect() == []
