"""Tests for the inverted multi-index against brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from eventimpact.llm.multi_index import Codebooks, MultiIndex
from tests.llm.corpus import documents

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def test_walk_yields_each_cell_once_ordered_by_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 2)), rng.normal(size=(5, 3)))
    query = rng.normal(size=5)
    distances = -(codebooks.first @ query[:2])[:, None] - codebooks.second @ query[2:]
    assert list(codebooks.walk(query)) == np.argsort(distances.ravel()).tolist()


@pytest.mark.parametrize("clustering", [0, 4])
def test_recall_and_exact_scores(spark, clustering):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 12))
    vectors += clustering * rng.normal(size=(30, 12)).repeat(100, axis=0)
    vectors = (vectors * rng.uniform(0.5, 2, (3000, 1))).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(3000), "embedding": list(vectors)})
    )
    index = MultiIndex(vectors_df, sample_size=1000, shard_size=400)
    results = sorted(
        index.search(vectors_df.filter("vec_id % 20 = 0"), n_trials=60).collect()
    )

    assert index.sizes.sum() == 3000
    vectors_f64, n_hits = vectors.astype(float), 0
    for i, query_id in enumerate(range(0, 3000, 20)):
        scores, rows = (vectors_f64 * vectors_f64[query_id]).sum(axis=1), results[
            20 * i :
        ][:20]
        true_neighbors = [
            n for n in np.argsort(-scores, kind="stable") if n != query_id
        ][:20]
        assert [(row.query_id, row.rank) for row in rows] == [
            (query_id, n) for n in range(1, 21)
        ]
        assert [row.score for row in rows] == pytest.approx(
            scores[[row.vec_id for row in rows]]
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        n_hits += len({row.vec_id for row in rows} & set(true_neighbors))
    assert n_hits / len(results) >= 0.9


def test_ignores_invalid_rows_and_breaks_ties_by_smaller_id(spark):
    rows = [
        (0, [1.0, 0.0, 0.0]),
        (3, [2.0, 1.0, 0.0]),
        (2, [2.0, 0.0, 1.0]),
        (1, [-1.0, 0.0, 0.0]),
    ]
    rows += [
        (20, None),
        (40, [0.0] * 3),
        (60, [9.0, None, 1.0]),
        (80, [math.nan, 1.0, 1.0]),
    ]
    rows += [
        (5, [math.inf, 1.0, 1.0]),
        (6, [9.0]),
        (7, []),
        (None, [9.0] * 3),
        rows[0],
        rows[1],
    ]
    vectors_df = documents(spark, rows, VECTORS_SCHEMA)
    results_df = MultiIndex(vectors_df).search(vectors_df.filter("vec_id % 20 = 0"))
    assert sorted(results_df.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


def test_duplicate_ids_do_not_displace_other_top_k_results(spark):
    rows = [(n, [n + 1.0, 1.0]) for n in range(60) for _ in range(3)]
    rows += [(59, [100.0 + n, 1.0]) for n in range(50)]
    vectors_df = documents(spark, rows, VECTORS_SCHEMA)
    results = sorted(
        MultiIndex(vectors_df).search(vectors_df.filter("vec_id = 0")).collect()
    )
    assert results == [(0, 1, 59, 150.0)] + [
        (0, 60 - n, n, n + 2.0) for n in range(58, 39, -1)
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates(spark, rows):
    vectors_df = documents(spark, rows, VECTORS_SCHEMA)
    assert MultiIndex(vectors_df).search(vectors_df).isEmpty()
