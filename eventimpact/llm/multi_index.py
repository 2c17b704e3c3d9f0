"""Maximum inner product search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised separately, and the pair of centroids identifies its cell. A
query probes cells in order of the summed distances from its halves to their centroids, generated
lazily from a heap, and the candidates in those cells are reranked by exact score. Distance is the
negated inner product with the centroid, so the sum estimates the score of the cell's entries.

Probe depth is calibrated by running brute-force search on a sample of queries and choosing the
depth that reaches the target recall. The index is partitioned into shards of bounded size,
splitting oversized cells, and each query is routed only to the shards it probes.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    exists,
    expr,
    forall,
    pmod,
    size,
    struct,
    xxhash64,
)

from eventimpact.llm.arrays import lengths_to_offsets, concat_ranges
from eventimpact.operators.ordering import top_n_per_group
from eventimpact.scratch import materialize
from eventimpact.settings import get_shuffle_partitions

ENTRIES_PER_CELL = 32
MAX_CENTROIDS = 1024
K_MEANS_ITERATIONS = 12
QUERIES_PER_BLOCK = 512
MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second halves of the vectors."""

    first: np.ndarray
    second: np.ndarray

    @property
    def n_cells(self) -> int:
        return len(self.first) * len(self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first_half, second_half = np.hsplit(vectors, [self.first.shape[1]])
        return _assign_to_centroids(first_half, self.first) * len(
            self.second
        ) + _assign_to_centroids(second_half, self.second)

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells by ascending summed distance, using the multi-sequence algorithm."""
        first_half, second_half = np.hsplit(query, [self.first.shape[1]])
        rows, columns = (
            sorted(zip((-(centroids @ half)).tolist(), range(len(centroids))))
            for centroids, half in (
                (self.first, first_half),
                (self.second, second_half),
            )
        )
        heap = [(rows[0][0] + columns[0][0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row][1] * len(columns) + columns[column][1]
            if column + 1 < len(columns):
                heapq.heappush(
                    heap, (rows[row][0] + columns[column + 1][0], row, column + 1)
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(heap, (rows[row + 1][0] + columns[0][0], row + 1, 0))

    def probe(
        self, query: np.ndarray, cell_sizes: np.ndarray, n_entries: int
    ) -> np.ndarray:
        """Return the non-empty cells a query must probe to cover ``n_entries`` entries."""
        probed_cells, cell_sizes = [], cell_sizes.data
        for cell in self.walk(query):
            if cell_sizes[cell]:
                probed_cells.append(cell)
                if (n_entries := n_entries - cell_sizes[cell]) <= 0:
                    break
        return np.array(probed_cells, np.int64)


class MultiIndex:
    """An inverted multi-index over the valid rows of ``vectors`` (vec_id, embedding).

    The codebooks are fitted on a deterministic sample of about ``sample_size`` rows. A row is
    excluded if its id is null, or if its vector is null, zero, not of the most common dimension, or
    has a null or non-finite component. For duplicate ids, the highest-scoring row is used. Other
    columns are ignored. Searching an empty index returns no rows.
    """

    def __init__(
        self, vectors: DataFrame, sample_size: int = 16_384, shard_size: int = 8192
    ):
        valid_vectors = _filter_valid_vectors(vectors)
        dim_counts = valid_vectors.groupBy(size("vector").alias("length")).count()
        self.length, self.n_entries = dim_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        valid_vectors = valid_vectors.filter(size("vector") == self.length)
        sample = _to_matrix(
            _sample_rows(valid_vectors, self.n_entries, sample_size)["vector"],
            self.length,
        )
        n_centroids = min(
            math.isqrt(self.n_entries // ENTRIES_PER_CELL) + 1, MAX_CENTROIDS
        )
        halves = np.hsplit(sample, [self.length // 2])
        codebooks = self.codebooks = Codebooks(
            *[_fit_k_means(half, n_centroids) for half in halves]
        )
        dim, self.shard_size = self.length, shard_size

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = codebooks.cells(_to_matrix(batch["vector"], dim))
                yield batch.append_column("cell", pa.array(cells))

        schema = "vec_id bigint, vector array<double>, cell bigint"
        self.entries = materialize(valid_vectors.mapInArrow(assign_cells, schema))
        cell_counts = self.entries.groupBy("cell").count().toArrow()
        self.sizes = np.zeros(codebooks.n_cells, np.int64)
        self.sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()

    def search(
        self, queries: DataFrame, k: int = 20, recall: float = 0.97, n_trials: int = 128
    ) -> DataFrame:
        """Return each query's approximate top ``k`` matches: query_id, rank, vec_id, exact score.

        ``queries`` has the same schema and validation rules as the indexed table. Entries with the
        query's own id are excluded, and ties are broken by ascending id. Probe depth is calibrated
        to reach the target ``recall`` on about ``n_trials`` sampled queries.
        """
        queries = _filter_valid_vectors(queries).filter(size("vector") == self.length)
        n_queries = queries.count()
        probe_depth = self._entries_needed(
            _sample_rows(queries, n_queries, n_trials), k, recall
        )
        n_blocks = max(math.ceil(n_queries / QUERIES_PER_BLOCK), 1)
        dim = self.length
        query_blocks = (
            self._visits(queries, max(probe_depth, self._entries_holding(k + 1)))
            .groupBy("shard", pmod(xxhash64("vec_id"), n_blocks).alias("block"))
            .agg(collect_list(struct("vec_id", "vector", "cells")).alias("queries"))
        )
        shards = self._shards().selectExpr(
            "*", f"explode(sequence(0L, {n_blocks - 1})) AS block"
        )
        n_partitions = get_shuffle_partitions(queries.sparkSession)
        joined = query_blocks.repartition(n_partitions, "shard", "block").join(
            shards, ["shard", "block"]
        )
        matches = joined.select("queries", "entries").mapInArrow(
            lambda batches: _rerank(batches, dim, k), MATCH_SCHEMA
        )
        return _select_top_k_matches(matches, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _entries_needed(self, sample_queries: pa.Table, k: int, recall: float) -> int:
        """Estimate how many entries a query must scan to reach the target recall."""
        dim = self.length
        query_ids = sample_queries["vec_id"].to_numpy()
        query_vectors = _to_matrix(sample_queries["vector"], dim)

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch["vec_id"].to_numpy()
                cells = batch["cell"].to_numpy()
                for query_index, scores in enumerate(
                    query_vectors @ _to_matrix(batch["vector"], dim).T
                ):
                    candidates = np.flatnonzero(ids != query_ids[query_index])
                    top_k = candidates[
                        _top_k_indices(scores[candidates], ids[candidates], k)
                    ]
                    columns = [
                        np.full(len(top_k), query_index),
                        ids[top_k],
                        scores[top_k],
                        cells[top_k],
                    ]
                    yield pa.record_batch(
                        columns, ["query_id", "vec_id", "score", "cell"]
                    )

        matches = self.entries.mapInArrow(
            search_brute_force, f"{MATCH_SCHEMA}, cell bigint"
        )
        ground_truth = top_n_per_group(
            matches, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        probe_depths = []
        for query_index, cells in (
            ground_truth.groupBy("query_id").agg(collect_list("cell")).collect()
        ):
            probe_order = np.fromiter(
                self.codebooks.walk(query_vectors[query_index]), np.int64
            )
            probe_depths.extend(
                lengths_to_offsets(self.sizes[probe_order])[
                    np.argsort(probe_order)[cells]
                ]
                + 1
            )
        return math.ceil(np.quantile(probe_depths, recall)) if probe_depths else 0

    def _entries_holding(self, n_ids: int) -> int:
        """Return the number of entries that guarantees ``n_ids`` distinct ids despite duplicates."""
        top_id_counts = (
            self.entries.groupBy("vec_id")
            .count()
            .orderBy(desc("count"))
            .take(n_ids - 1)
        )
        return sum(row["count"] for row in top_id_counts) + 1

    def _shards(self) -> DataFrame:
        """Partition the entries, in cell order, into shards of about ``shard_size`` entries."""
        layout = {"cell": np.arange(len(self.sizes)), "size": self.sizes}
        layout = pa.table({**layout, "start": lengths_to_offsets(self.sizes)[:-1]})
        cells = broadcast(self.entries.sparkSession.createDataFrame(layout))
        shard = expr(f"(start + pmod(xxhash64(vec_id), size)) DIV {self.shard_size}")
        by_shard = self.entries.join(cells, "cell").groupBy(shard.alias("shard"))
        return by_shard.agg(
            collect_list(struct("vec_id", "vector", "cell")).alias("entries")
        )

    def _visits(self, queries: DataFrame, n_entries: int) -> DataFrame:
        """Return one row per query and probed shard, with the cells to scan in that shard."""
        codebooks = self.codebooks
        cell_sizes = self.sizes
        shard_size = self.shard_size
        dim = self.length

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            column_names = ["vec_id", "vector", "shard", "cells"]
            offsets = lengths_to_offsets(cell_sizes)
            first_shard = offsets[:-1] // shard_size
            last_shard = (offsets[1:] - 1) // shard_size
            for batch in batches:
                for row, query in enumerate(_to_matrix(batch["vector"], dim)):
                    cells = np.sort(codebooks.probe(query, cell_sizes, n_entries))
                    shards_per_cell = last_shard[cells] - first_shard[cells] + 1
                    shards, counts = np.unique(
                        concat_ranges(first_shard[cells], shards_per_cell),
                        return_counts=True,
                    )
                    cell_lists = pa.ListArray.from_arrays(
                        lengths_to_offsets(counts), np.repeat(cells, shards_per_cell)
                    )
                    query_columns = batch.take(np.full(len(shards), row)).columns
                    yield pa.record_batch(
                        [*query_columns, shards, cell_lists], column_names
                    )

        schema = (
            "vec_id bigint, vector array<double>, shard bigint, cells array<bigint>"
        )
        repartitioned = queries.repartition(
            get_shuffle_partitions(queries.sparkSession), "vec_id"
        )
        return repartitioned.mapInArrow(route_queries, schema)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("bigint"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    return typed.filter(
        col("vec_id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )


def _sample_rows(df: DataFrame, n_rows: int, sample_size: int) -> pa.Table:
    """Sample about ``sample_size`` rows, capped at twice that. Smaller inputs are kept in full."""
    sampled = df.filter(
        pmod(xxhash64("vec_id", "vector"), max(n_rows, 1)) < sample_size
    )
    return sampled.orderBy("vec_id", "vector").limit(2 * sample_size).toArrow()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), float).reshape(-1, dim)


def _assign_to_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def _fit_k_means(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm on deduplicated points, so duplicates attract only one centroid."""
    if not points.size:
        return np.zeros((1, points.shape[1]))
    points = np.unique(points, axis=0)
    centroids = np.random.default_rng(0).permutation(points)[:n_centroids]
    for _ in range(K_MEANS_ITERATIONS):
        labels = _assign_to_centroids(points, centroids)
        counts = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T]
        )
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


def _rerank(
    batches: Iterator[pa.RecordBatch], dim: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` entries in its probed cells, per query block and shard."""
    for batch in batches:
        for queries, entries in zip(*batch.columns):
            ids, vectors, cells = entries.values.sort(by="cell").flatten()
            ids = ids.to_numpy()
            vectors = _to_matrix(vectors, dim)
            cells = cells.to_numpy()
            query_ids, query_vectors, cell_lists = queries.values.flatten()
            query_vectors, matches = _to_matrix(query_vectors, dim), []
            for query_id, query, probed_cells in zip(
                query_ids.to_numpy(), query_vectors, cell_lists
            ):
                starts, ends = np.searchsorted(
                    cells, probed_cells.values.to_numpy() + [[0], [1]]
                )
                candidates = concat_ranges(starts, ends - starts)
                candidates = candidates[ids[candidates] != query_id]
                # Unlike matmul, einsum scores identical vectors identically at any row position.
                scores = np.einsum("ij,j->i", vectors.take(candidates, axis=0), query)
                top_k = _top_k_indices(scores, ids[candidates], k)
                matches.append(
                    (
                        np.full(len(top_k), query_id),
                        ids[candidates[top_k]],
                        scores[top_k],
                    )
                )
            columns = [np.concatenate(column) for column in zip(*matches)]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return indices of the top ``k`` distinct ids by maximum score, with ties by ascending id."""
    n_candidates = k
    while True:
        threshold = (
            np.partition(scores, -n_candidates)[-n_candidates]
            if len(scores) > n_candidates
            else -np.inf
        )
        candidates = np.flatnonzero(scores >= threshold)
        ranked = candidates[np.lexsort((ids[candidates], -scores[candidates]))]
        _, first_indices = np.unique(ids[ranked], return_index=True)
        if len(first_indices) >= k or len(scores) <= n_candidates:
            return ranked[np.sort(first_indices)[:k]]
        n_candidates *= 4


def _select_top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return top_n_per_group(
        deduplicated, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
