"""Test the generic operators against plain Python results, using data skewed toward one key."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last

from eventimpact.operators import joins
from eventimpact.operators.asof import (
    find_nearest_before_and_after,
    with_previous_event,
)
from eventimpact.operators.graph import connected_components, pagerank
from eventimpact.operators.joins import (
    SALT_COL,
    HotKeys,
    range_join,
    count_cooccurrences,
    skew_join,
)
from eventimpact.operators.medians import median_by
from eventimpact.operators.ordering import (
    first_per_group,
    compute_mean_ranks,
    nearest_join,
    with_row_number,
    with_running_max,
)
from eventimpact.scratch import materialize


@pytest.fixture
def rng():
    return random.Random(7)


def sample_skewed_key(rng):
    return rng.choice(["hot"] * 6 + ["a", "b", None])


def march_date(day):
    return date(2026, 3, 1) + timedelta(day - 1)


def collect_row_counts(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("listed_keys", [1, 100])
def test_skew_join_keeps_every_row(
    spark, as_on_a_cluster, rng, monkeypatch, listed_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", listed_keys)
    rows = [(sample_skewed_key(rng), n) for n in range(200)]
    lookup = [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)]
    joined_df = skew_join(
        spark.createDataFrame(rows, "k string, n int"),
        spark.createDataFrame(lookup, "k string, v int"),
        ["k"],
        "left",
    )
    matches = {key: [v for k, v in lookup if k == key] or [None] for key, _ in rows}
    assert collect_row_counts(joined_df) == Counter(
        (k, n, v) for k, n in rows for v in matches[k]
    )


@pytest.mark.parametrize("listed_keys", [1, 100])
def test_salts_all_hot_keys_and_no_others(
    spark, as_on_a_cluster, monkeypatch, listed_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", listed_keys)
    df = spark.range(403).selectExpr("if(id < 400, string(id % 3), 'rare') AS k", "id")
    bucket_counts = collect_row_counts(
        HotKeys(df, ["k"]).scatter(df).select("k", SALT_COL)
    )
    assert bucket_counts["rare", 0] == 3
    assert max(bucket_counts.values()) < 20


@pytest.mark.parametrize("bucket_days", [1, 5, 100])
def test_range_join_includes_start_and_excludes_end(spark, rng, bucket_days):
    windows = [
        (rng.choice("ab"), march_date(s), march_date(s + rng.randrange(12)))
        for s in range(30)
    ]
    points = [(key, march_date(day)) for key in "ac" for day in range(45)]
    joined_df = range_join(
        spark.createDataFrame(windows, "k string, start_date date, end_date date"),
        spark.createDataFrame(points, "k string, day date"),
        ["k"],
        "day",
        bucket_days=bucket_days,
    )
    expected = [
        (k, s, e, d)
        for k, s, e in windows
        for key, d in points
        if key == k and s <= d < e
    ]
    assert collect_row_counts(joined_df) == Counter(expected)


def test_count_cooccurrences_counts_each_pair_once_per_group(
    spark, as_on_a_cluster, rng
):
    groups = {0: range(25), **{g: rng.sample(range(30), 3) for g in range(1, 12)}}
    df = spark.createDataFrame(
        [(g, m) for g in groups for m in groups[g]], "g int, m int"
    )
    pair_counts = Counter(
        pair for g in groups for pair in combinations(sorted(groups[g]), 2)
    )
    assert collect_row_counts(count_cooccurrences(df, "g", "m")) == Counter(
        (*p, n) for p, n in pair_counts.items()
    )


@pytest.mark.parametrize("keys", [["k"], []])
def test_row_numbers_are_consecutive_across_partitions(
    spark, as_on_a_cluster, rng, keys
):
    rows = [(sample_skewed_key(rng), rng.choice([None, 1, 2]), n) for n in range(300)]
    df = spark.createDataFrame(rows, "k string, v int, n int")
    actual_df = with_row_number(df, keys, [desc_nulls_last("v"), "n"], "place")
    group_counts, expected = Counter(), {}
    for k, _, n in sorted(rows, key=lambda row: (-(row[1] or 0), row[2])):
        group_counts[k if keys else "all"] += 1
        expected[n] = group_counts[k if keys else "all"]
    assert {row.n: row.place for row in actual_df.collect()} == expected


def test_running_max_propagates_across_all_null_partitions(spark, as_on_a_cluster):
    df = spark.range(200).selectExpr(
        "id < 150 AS k", "id", "if(id IN (3, 120), id, NULL) AS v"
    )
    actual = (
        with_running_max(df, ["k"], ["id"], col("v"), "latest").orderBy("id").collect()
    )
    assert [row.latest for row in actual] == [None] * 3 + [3] * 117 + [120] * 30 + [
        None
    ] * 50


def test_tied_values_share_mean_rank(spark, as_on_a_cluster):
    df = spark.createDataFrame(
        [("k", v) for v in (5, 1, 5, 9, 5, 1)], "k string, v int"
    )
    assert {r.v: r.r for r in compute_mean_ranks(df, ["k"], "v", "r").collect()} == {
        1: 1.5,
        5: 4,
        9: 6,
    }


def test_nearest_join_matches_across_partitions_and_breaks_ties(
    spark, as_on_a_cluster, rng
):
    rows = [(rng.choice("aaab-"), rng.randrange(-5, 60), n) for n in range(300)]
    rows.append(("a", -(2**63), -1))
    candidates = [(rng.choice("ab"), 10 * rng.randrange(6), f"c{n}") for n in range(9)]
    matched_df = nearest_join(
        spark.createDataFrame(rows, "k string, v bigint, n int"),
        spark.createDataFrame(candidates, "k string, v bigint, name string"),
        ["k"],
        "v",
        "best",
    )
    expected = {
        n: min((abs(v - value), name) for key, value, name in candidates if key == k)[1]
        for k, v, n in rows
        if k != "-"
    }
    assert {row.n: row.best.name for row in matched_df.collect()} == expected


def test_first_per_group_limits_rows_before_shuffle(spark):
    first_df = first_per_group(
        spark.range(100).selectExpr("id % 2 AS k", "id"), ["k"], ["id"]
    )
    assert sorted(first_df.collect()) == [(0, 0), (1, 1)]
    assert "Partial" in first_df._jdf.queryExecution().executedPlan().toString()


def test_median_by_is_exact_after_range_narrowing(spark, as_on_a_cluster, rng):
    groups = {
        "even": [rng.gauss(0, 1) for _ in range(30_000)],
        "odd": [rng.expovariate(1) ** 9 for _ in range(2_001)],
        "mostly zero": [0.0] * 900 + [rng.gauss(0, 1) for _ in range(500)],
        "two values": [1.0, 2.0] * 400,
        "at the top": [7.0] * 51 + [rng.random() for _ in range(50)],
        "at the bottom": [-7.0] * 50 + [rng.random() for _ in range(50)],
        "small": [3.0, 1.0],
        None: [float(n) for n in range(9)],
    }
    rows = [(k, v) for k, values in groups.items() for v in values + [None] * 7]
    df = materialize(spark.createDataFrame(rows, "k string, v double"))
    actual = median_by(df, ["k"], "v", "m", F.max("v").alias("top")).collect()
    expected = {
        k: (statistics.median(values), max(values)) for k, values in groups.items()
    }
    assert {row.k: (row.m, row.top) for row in actual} == expected


def test_nearest_date_is_selected_even_if_value_is_null(spark):
    bars = [(5, 7.0), (6, None), (8, 99.0), (9, 1.0), (9, 2.0), (9, None), (10, 50.0)]
    rows = [(march_date(8), march_date(day), value) for day, value in bars]
    df = spark.createDataFrame(rows, "e date, d date, v double")
    actual = find_nearest_before_and_after(df, ["e"], "e", "d", "v").collect()
    assert actual == [(march_date(8), march_date(6), None, march_date(9), 2.0)]


def test_previous_event_is_strictly_earlier(spark):
    df = spark.createDataFrame(
        [("k", march_date(d)) for d in (1, 3, 4, 9)], "k string, d date"
    )
    events_df = spark.createDataFrame(
        [("k", march_date(3))] * 2 + [("x", march_date(5))], "k string, e date"
    )
    actual = sorted(with_previous_event(df, events_df, ["k"], "d", "e").collect())
    assert [row.e for row in actual] == [None, None, march_date(3), march_date(3)]


def test_connected_components_finds_long_chain_hub_and_singleton(spark):
    chain = [(f"c{n + step}", f"link{n}") for n in range(60) for step in (0, 1)]
    hub = [(f"h{n}", "c1") for n in range(40)]
    edges_df = spark.createDataFrame(
        [*chain, *hub, ("alone", "own")], "team string, ticker string"
    )
    components = defaultdict(set)
    for team, label in connected_components(
        materialize(edges_df), "team", "ticker"
    ).collect():
        components[label].add(team)
    assert sorted(components.values(), key=len) == [
        {"alone"},
        set(dict(hub)),
        set(dict(chain)),
    ]


def test_pagerank_matches_exact_solution(spark, rng):
    edges = {(f"t{n}", "hub") for n in range(30)} | {("same", "same")}
    edges |= {(f"t{rng.randrange(40)}", f"s{rng.randrange(50)}") for _ in range(70)}
    nodes = sorted({("a", a) for a, _ in edges} | {("b", b) for _, b in edges})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for a, b in edges:
        adjacency[nodes.index(("a", a)), nodes.index(("b", b))] = 1
    adjacency += adjacency.T
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    expected_scores = np.linalg.solve(
        coefficients, np.full(len(nodes), 0.15 / len(nodes))
    )

    edges_df = materialize(spark.createDataFrame(sorted(edges), "a string, b string"))
    actual = sorted(pagerank(edges_df, "a", "b").collect())
    assert [row[:2] for row in actual] == nodes
    assert [row.n_links for row in actual] == list(adjacency.sum(axis=0))
    assert [row.score for row in actual] == pytest.approx(expected_scores, rel=5e-4)
