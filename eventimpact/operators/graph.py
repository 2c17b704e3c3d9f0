"""Connected components and PageRank for bipartite graphs."""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, lit, struct, xxhash64

from eventimpact.errors import NotConvergedError
from eventimpact.operators.joins import HotKeys, skew_join
from eventimpact.scratch import run_concurrently, materialize

MAX_PAGERANK_STEPS = 200


def connected_components(links: DataFrame, node_col: str, via_col: str) -> DataFrame:
    """Assign the same ``label`` to all nodes connected through shared ``via_col`` values.

    Each iteration merges nodes that select the same neighbour by pseudo-random priority. The graph
    contracts by a constant factor each time, so even a long chain needs only O(log n) iterations.
    """
    representatives = links.groupBy(via_col).agg(
        F.min(_hash_priority(node_col, 0))["node"].alias("neighbour")
    )
    star_edges = materialize(
        skew_join(links, representatives, [via_col])
        .select(col(node_col).alias("node"), "neighbour")
        .distinct()
    )
    edges = _symmetrize_edges(star_edges)
    label_mappings = []
    for step in count():
        if edges.isEmpty():
            break
        # Use each seed twice: a high-degree node first takes the minimum label among its
        # neighbours, then propagates it to all of them.
        min_label = F.min(
            least(
                _hash_priority("node", step // 2),
                _hash_priority("neighbour", step // 2),
            )
        )["node"]
        label_mappings.append(
            materialize(edges.groupBy("node").agg(min_label.alias("label")))
        )
        edges = materialize(_relabel_edges(edges, label_mappings[-1]))

    labels = label_mappings.pop() if label_mappings else edges.toDF("node", "label")
    for mapping in reversed(label_mappings):
        final_labels = labels.toDF("label", "final")
        labels = skew_join(mapping, final_labels, ["label"], "left").select(
            "node", coalesce("final", "label").alias("label")
        )
    all_nodes = star_edges.select("node").distinct().join(labels, "node", "left")
    return all_nodes.select(
        col("node").alias(node_col), coalesce("label", "node").alias("label")
    )


def _hash_priority(node_col: str, seed: int) -> Column:
    return struct(
        xxhash64(node_col, lit(seed)).alias("draw"), col(node_col).alias("node")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter("node != neighbour")
    return non_loop_edges.union(non_loop_edges.select("neighbour", "node"))


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Relabel both endpoints of every edge. Edges are symmetric, so both joins share hot keys."""
    hot_keys = HotKeys(edges, ["node"])
    for _ in range(2):
        edges = hot_keys.join(edges, labels).selectExpr(
            "neighbour AS node", "label AS neighbour"
        )
        edges = edges.distinct()
    return edges.filter("node != neighbour")


def pagerank(
    links: DataFrame,
    left_col: str,
    right_col: str,
    damping: float = 0.85,
    tolerance: float = 5e-4,
) -> DataFrame:
    """Compute PageRank over distinct undirected links, to a relative error of ``tolerance``.

    Returns kind (the node's column name), node, n_links and score. Right scores are derived from
    left scores, so only the left side is iterated, using the optimal momentum for the known
    spectrum. This takes about ten iterations, versus sixty for plain power iteration. Scores are
    scaled to a mean of 1 while iterating, so residuals below ``tolerance * (1 - damping)``
    guarantee the error bound.
    """
    spark = links.sparkSession
    left_hot_keys, right_hot_keys, state = run_concurrently(
        spark,
        lambda: HotKeys(links, [left_col]),
        lambda: HotKeys(links, [right_col]),
        lambda: materialize(
            links.groupBy(left_col).agg(
                F.count("*").alias("n_links"),
                lit(1.0).alias("score"),
                lit(0.0).alias("move"),
            )
        ),
    )

    def propagate(scores: DataFrame, hot_keys: HotKeys, target_col: str) -> DataFrame:
        contributions = scores.selectExpr(*hot_keys.keys, "score / n_links AS share")
        new_score = expr(f"{1 - damping}D + {damping}D * sum(share) AS score")
        return (
            hot_keys.join(links, contributions)
            .groupBy(target_col)
            .agg(F.count("*").alias("n_links"), new_score)
        )

    sqrt_min_eigval = math.sqrt(1 - damping**2)
    step_size = 4 / (1 + sqrt_min_eigval) ** 2
    momentum = ((1 - sqrt_min_eigval) / (1 + sqrt_min_eigval)) ** 2
    for _ in range(MAX_PAGERANK_STEPS):
        propagated = propagate(
            propagate(state, left_hot_keys, right_col), right_hot_keys, left_col
        )
        state = materialize(
            propagated.join(
                state.selectExpr(left_col, "score AS checked", "move"), left_col
            )
            .withColumn("residual", expr("score - checked"))
            .withColumn("move", expr(f"{step_size}D * residual + {momentum}D * move"))
            .withColumn("score", expr("checked + move"))
        )
        if state.filter(F.abs("residual") > tolerance * (1 - damping)).isEmpty():
            break
    else:
        raise NotConvergedError(f"PageRank needs more than {MAX_PAGERANK_STEPS} steps")

    def with_kind(scores: DataFrame, kind: str) -> DataFrame:
        return scores.selectExpr(
            f"'{kind}' AS kind", f"{kind} AS node", "n_links", "score"
        )

    converged = state.withColumn("score", expr("checked + residual"))
    nodes = materialize(
        with_kind(converged, left_col).union(
            with_kind(propagate(converged, left_hot_keys, right_col), right_col)
        )
    )
    return nodes.withColumn("score", col("score") / max(nodes.count(), 1))
