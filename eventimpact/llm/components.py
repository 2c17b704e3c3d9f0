"""Find connected components over 64-bit IDs by graph contraction within bounded partitions.

Edges (node, hub) are hash-partitioned by node into task-sized partitions. Each partition merges
hubs that share a node, and those merges become the edges of the next, smaller level. A high-degree
hub is spread across all partitions, so no task ever holds an entire large component.
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from eventimpact.llm import arrays
from eventimpact.operators.joins import skew_join
from eventimpact.scratch import materialize
from eventimpact.settings import get_rows_per_task


def label_components(edges: DataFrame) -> DataFrame:
    """Return (node, label) rows, where nodes connected through hubs share a label."""
    edges = materialize(edges.toDF("node", "hub"))
    labels_by_level = []
    for level in count():
        n_partitions = math.ceil(edges.count() / get_rows_per_task(edges.sparkSession))
        if not n_partitions:
            break
        contracted = materialize(_contract_graph(edges, n_partitions, level))
        labels_by_level.append(
            contracted.filter("NOT is_merge").selectExpr("node", "hub AS label")
        )
        edges = contracted.filter("is_merge").select("node", "hub")

    labels = labels_by_level.pop() if labels_by_level else edges.toDF("node", "label")
    for level_labels in reversed(labels_by_level):
        joined = skew_join(
            level_labels, labels.toDF("label", "final"), ["label"], "left"
        )
        labels = joined.select("node", coalesce("final", "label").alias("label"))
    return labels


def find_component_roots(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's component, given zero-based (2, n) ``edges``."""
    roots = np.arange(n_nodes)
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].ravel(), roots[edges[::-1]].ravel())
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_graph(edges: DataFrame, n_partitions: int, level: int) -> DataFrame:
    """Map each node and each merged hub to its representative hub within the partition."""

    def contract_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("node")
        nodes = partition["node"].to_numpy()
        hubs = partition["hub"].to_numpy()
        # A new pseudo-random order at every level shrinks even a long chain by a constant factor.
        priorities = arrays.mix64(arrays.mix64(hubs.view(np.uint64)) + np.uint64(level))
        _, first_idx, hub_idx = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        hubs = hubs[first_idx]
        is_first = arrays.run_start_mask(nodes)
        hub_edges = np.stack([hub_idx[:-1], hub_idx[1:]])[:, ~is_first[1:]]
        roots = hubs[find_component_roots(hub_edges, len(hubs))]
        merged_idx = np.unique(hub_edges)
        return pa.table(
            {
                "node": np.append(nodes[is_first], hubs[merged_idx]),
                "hub": roots[np.append(hub_idx[is_first], merged_idx)],
                "is_merge": np.repeat([False, True], [is_first.sum(), len(merged_idx)]),
            }
        )

    partitioned = edges.withColumn(
        "part", pmod(xxhash64("node", lit(level)), n_partitions)
    )
    return partitioned.groupBy("part").applyInArrow(
        contract_partition, "node bigint, hub bigint, is_merge boolean"
    )
