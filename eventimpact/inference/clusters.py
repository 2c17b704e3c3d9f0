"""Cluster sponsors by their share price paths over the three trading days after a podium finish."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit, struct, when

from eventimpact.errors import NotConvergedError
from eventimpact.functions.aggregates import deterministic_mean
from eventimpact.operators.ordering import with_row_number
from eventimpact.scratch import materialize
from eventimpact.store import Store, Table

DAY_OFFSETS = (1, 2, 3)
PATH_COLUMNS = [f"path_{day}" for day in DAY_OFFSETS]
MAX_REACTION = 10
NUM_CLUSTERS = 4
# K-means has converged once at most this fraction of tickers would be reassigned.
CONVERGENCE_FRACTION = 0.01
MAX_ITERATIONS = 300
# Squared distances up to this value are treated as rounding error in the mean.
DISTANCE_EPSILON = 1e-26

Centroids = dict[int, list[float]]

CENTROIDS_TABLE = Table(
    "reaction_centres",
    "cluster int, n_tickers bigint, path_1 double, path_2 double, path_3 double",
)


def compute_podium_paths(points: DataFrame) -> DataFrame:
    """Compute each ticker's mean price path after podium finishes, clipping outliers."""
    clipped = least(greatest("path_pct", lit(-MAX_REACTION)), lit(MAX_REACTION))
    means = [
        deterministic_mean(when(col("day_offset") == day, clipped)).alias(name)
        for day, name in zip(DAY_OFFSETS, PATH_COLUMNS)
    ]
    reactions = points.filter("finish IN ('win', 'podium') AND day_offset > 0")
    return reactions.groupBy("ticker").agg(*means).dropna()


def cluster_paths(store: Store, paths: DataFrame) -> DataFrame:
    """Assign each path a k-means ``cluster`` and store the centroids."""
    assignments = _fit_k_means(materialize(paths))
    with store.update() as transaction:
        summary = assignments.groupBy("cluster").agg(
            count("*").alias("n_tickers"), *_centroid_aggregates()
        )
        transaction.replace(CENTROIDS_TABLE, summary, clustered=True)
    return assignments


def _fit_k_means(paths: DataFrame) -> DataFrame:
    """Run Lloyd's algorithm, initialized with equal-sized buckets ordered by ``path_2``.

    Unlike random sampling, this initialization is independent of partitioning, and later iterations
    can only improve on it.
    """
    num_rows = paths.count()
    assignments = with_row_number(paths, [], ["path_2", "ticker"], "place", "bigint")
    assignments = assignments.select(
        *paths.columns, _ntile_bucket(num_rows).alias("cluster")
    )
    if not num_rows:
        return assignments
    centroids, _ = _recompute_centroids(assignments, col("cluster"))
    for _ in range(MAX_ITERATIONS):
        centroids, reseeded = _reseed_empty_cluster(paths, centroids)
        nearest_cluster = _nearest_centroid(centroids)["cluster"]
        centroids, num_reassigned = _recompute_centroids(assignments, nearest_cluster)
        if not reseeded and num_reassigned <= CONVERGENCE_FRACTION * num_rows:
            return assignments
        assignments = paths.withColumn("cluster", nearest_cluster)
    raise NotConvergedError(f"the clusters need more than {MAX_ITERATIONS} steps")


def _centroid_aggregates() -> list[Column]:
    return [deterministic_mean(col(name)).alias(name) for name in PATH_COLUMNS]


def _ntile_bucket(num_rows: int) -> Column:
    """Map the row number in ``place`` to a zero-based ntile bucket, with larger buckets first."""
    bucket_size, remainder = divmod(num_rows, NUM_CLUSTERS)
    upper_bounds = [
        bucket * bucket_size + min(bucket, remainder)
        for bucket in range(1, NUM_CLUSTERS)
    ]
    return sum((col("place") > bound).cast("int") for bound in upper_bounds)


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a (distance, cluster) struct for the nearest centroid by squared distance."""
    candidates = []
    for cluster, centroid in centroids.items():
        distance = " + ".join(
            f"pow({name} - {coord!r}D, 2)"
            for name, coord in zip(PATH_COLUMNS, centroid)
        )
        candidates.append(f"struct({distance} AS distance, {cluster} AS cluster)")
    return expr(f"array_min(array({', '.join(candidates)}))")


def _recompute_centroids(
    assignments: DataFrame, target_cluster: Column
) -> tuple[Centroids, int]:
    """Return the centroid of each ``target_cluster`` and how many rows would be reassigned."""
    cluster_stats = (
        assignments.withColumn("target", target_cluster)
        .groupBy("target")
        .agg(expr("count_if(target != cluster) AS moved"), *_centroid_aggregates())
        .collect()
    )
    centroids = {
        row.target: [row[name] for name in PATH_COLUMNS] for row in cluster_stats
    }
    return centroids, sum(row.moved for row in cluster_stats)


def _reseed_empty_cluster(
    paths: DataFrame, centroids: Centroids
) -> tuple[Centroids, bool]:
    """Reseed one empty cluster, if any, at the point farthest from its nearest centroid."""
    empty_clusters = [
        cluster for cluster in range(NUM_CLUSTERS) if cluster not in centroids
    ]
    if empty_clusters:
        farthest = F.max(
            struct(_nearest_centroid(centroids)["distance"], *PATH_COLUMNS)
        )
        distance, *point = paths.agg(farthest).first()[0]
        if distance > DISTANCE_EPSILON:
            return {**centroids, empty_clusters[0]: point}, True
    return centroids, False
