"""Tests for source mixing with weighted fair queueing, using hand-computed cases."""

from collections import Counter

import pytest

from eventimpact.errors import InvalidArgumentError
from eventimpact.llm.mixing import mix_documents, plan_mix, assign_round_robin_weights
from tests.llm.corpus import documents

DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def get_values_by_source(plan, column):
    return {row.source: row[column] for row in plan}


def sum_taken_by_source(plan):
    return sum((Counter({row.source: row.taken}) for row in plan), Counter())


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    docs_df = documents(
        spark,
        [(1, "", s) for s in ("b", None, "é", "B", "b10", "b2", "b")],
        DOCS_SCHEMA,
    )
    weights = dict(assign_round_robin_weights(docs_df).collect())
    assert weights == {"B": 1, "b": 2, "b10": 3, "b2": 1, "é": 2, None: 3}


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # Of 120 words, the null source would get 60 but is capped at 3 x 2.
    # Then b would get 76 but is capped at 3 x 18.
    sources = ["a"] * 50 + ["b"] * 9 + [None]
    docs_df = documents(
        spark, [(n, "two\twords", s) for n, s in enumerate(sources)], DOCS_SCHEMA
    )
    plan = plan_mix(docs_df, assign_round_robin_weights(docs_df)).collect()
    assert get_values_by_source(plan, "source_size") == {"a": 100, "b": 18, None: 2}
    assert (
        get_values_by_source(plan, "target")
        == sum_taken_by_source(plan)
        == {"a": 60, "b": 54, None: 6}
    )
    assert sorted(start for row in plan for start in row.starts) == list(
        range(0, 120, 2)
    )


def test_stream_prefixes_are_proportional_and_plan_is_deterministic(spark, rng):
    rows = [(n, "w " * rng.randint(1, 20), rng.choice("aaabc")) for n in range(300)]
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("b", 2.0), ("c", 5.0)], WEIGHTS_SCHEMA
    )
    plan = sorted(plan_mix(documents(spark, rows, DOCS_SCHEMA), weights_df).collect())
    budget = sum(row.size for row in plan)
    assert budget - 20 < sum(row.taken for row in plan) <= budget
    for source, target in get_values_by_source(plan, "target").items():
        source_rows = [row for row in plan if row.source == source]
        assert (
            max(len(r.starts) for r in source_rows)
            - min(len(r.starts) for r in source_rows)
            <= 1
        )
        for fraction in (0.25, 0.5, 1):
            words_in_prefix = sum(
                r.size
                for r in source_rows
                for start in r.starts
                if start < fraction * budget
            )
            assert words_in_prefix == pytest.approx(fraction * target, abs=40)
    assert (
        sorted(
            plan_mix(documents(spark, rows[::-1], DOCS_SCHEMA), weights_df).collect()
        )
        == plan
    )


def test_edge_case_rows_and_unweighted_sources(spark):
    rows = [
        (1, "x y", "a"),
        (1, "x y", "a"),
        (None, "p q", "a"),
        (2, None, "a"),
        (3, "", "b"),
    ]
    docs_df = documents(
        spark, [*rows, (4, "w " * 100_000, "unlisted"), (5, "z", "c")], DOCS_SCHEMA
    )
    weights = [
        ("a", 1.0),
        ("a", None),
        ("b", 1.0),
        ("c", float("nan")),
        ("absent", 9.0),
    ]
    mixed_df = mix_documents(docs_df, spark.createDataFrame(weights, WEIGHTS_SCHEMA))
    assert Counter(mixed_df.collect()) == dict.fromkeys(docs_df.collect()[1:3], 3)


def test_empty_table_and_invalid_arguments(spark):
    docs_df = documents(spark, [], DOCS_SCHEMA)
    assert mix_documents(docs_df, assign_round_robin_weights(docs_df)).isEmpty()
    with pytest.raises(InvalidArgumentError):
        plan_mix(docs_df, docs_df, max_passes=0)
