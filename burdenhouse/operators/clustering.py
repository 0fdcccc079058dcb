"""Deterministic k-means, independent of row order and partitioning.

MLlib's implementation has no such guarantee and tries one initialization per run. Here each pass
over the data advances several initializations. Only their centroids are collected to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from burdenhouse.errors import ConvergenceError
from burdenhouse.functions.literals import constant

Centroids = list[list[float]]

# A run has converged when at most this fraction of points would change cluster.
_CONVERGENCE_FRACTION = 0.01
# Prune a run that costs more than a converged one once its relative improvement falls below this.
_MIN_IMPROVEMENT = 0.02
# Coordinates are summed as fixed-point integers at this scale, so the sums are exact.
_FIXED_POINT_SCALE = 2**28


@dataclass(frozen=True)
class _ClusteringState:
    """The result of assigning points to their nearest `centres`. `moved` is the fraction reassigned."""

    centres: Centroids
    means: Centroids
    cost: float = math.inf
    moved: float = 1.0


def k_means(
    points: DataFrame,
    key: str,
    features: Sequence[str],
    num_clusters: int,
    num_starts: int = 12,
    most_passes: int = 100,
) -> DataFrame:
    """Add a zero-based `cluster` column. With too few distinct points, each gets its own cluster.

    Features must be between 0 and 1. Every iteration scans `points`, so materialize it first.
    """
    seeds = _init_centroids(points, key, features, num_clusters, num_starts)
    if not seeds[0]:
        return points.withColumn("cluster", F.lit(0))
    centroids = _find_best_clustering(points, features, seeds, most_passes).centres
    return points.withColumn("centres", constant(centroids)).selectExpr(
        *points.columns,
        f"{_nearest_centroid_sql('centres', features, len(centroids))} AS cluster",
    )


def _squared_distances_sql(
    centroids_sql: str, features: Sequence[str], num_centroids: int
) -> str:
    """Build SQL for the squared distances from a point to each centroid in an array."""

    def distance_sql(index: int) -> str:
        diffs = (
            f"{name} - {centroids_sql}[{index}][{axis}]"
            for axis, name in enumerate(features)
        )
        return " + ".join(f"power({diff}, 2)" for diff in diffs)

    return f"array({', '.join(map(distance_sql, range(num_centroids)))})"


def _nearest_centroid_sql(
    centroids_sql: str, features: Sequence[str], num_centroids: int
) -> str:
    distances = _squared_distances_sql(centroids_sql, features, num_centroids)
    return f"int(array_position({distances}, array_min({distances})) - 1)"


def _explode_by_start(
    points: DataFrame, centroids_by_start: Sequence[Sequence[Centroids]]
) -> DataFrame:
    """Replicate each point per initialization (`start`), with its centroid lists in `own`."""
    return points.select(
        "*", F.posexplode(constant(centroids_by_start)).alias("start", "own")
    )


def _init_centroids(
    points: DataFrame,
    key: str,
    features: Sequence[str],
    num_clusters: int,
    num_starts: int,
) -> list[Centroids]:
    """Sample seeds with k-means++, weighting points by squared distance to the nearest seed.

    Weighted sampling uses exponentially distributed keys, so it only needs a min aggregation.
    """
    seeds: list[Centroids] = [[] for _ in range(num_starts)]
    for num_seeds in range(num_clusters):
        weight = (
            f"array_min({_squared_distances_sql('own[0]', features, num_seeds)})"
            if num_seeds
            else "1"
        )
        uniform = f"(shiftrightunsigned(xxhash64({key}, start, {num_seeds}), 11) + 0.5D) / {2**53}"
        sampled_rows = (
            _explode_by_start(points, [[centroids] for centroids in seeds])
            .withColumn("wait", F.expr(f"try_divide(-ln({uniform}), {weight})"))
            .groupBy("start")
            .agg(*[F.min_by(name, "wait").alias(name) for name in features])
            .dropna()
            .collect()
        )
        if not sampled_rows:
            break
        for start, *point in sampled_rows:
            seeds[start].append(point)
    return seeds


def _find_best_clustering(
    points: DataFrame, features: Sequence[str], seeds: list[Centroids], most_passes: int
) -> _ClusteringState:
    """Run Lloyd's algorithm from every initialization and return the lowest-cost converged result.

    A run that produces an empty cluster before converging is discarded.
    """
    active = _run_lloyd_iteration(
        points,
        features,
        [_ClusteringState(centroids, centroids) for centroids in seeds],
    )
    best = _ClusteringState([], [])
    for _ in range(most_passes):
        unconverged = []
        for previous, current in zip(
            active, _run_lloyd_iteration(points, features, active), strict=True
        ):
            if current.moved <= _CONVERGENCE_FRACTION:
                best = previous if previous.cost < best.cost else best
            elif len(current.means) == len(previous.means):
                unconverged.append((previous, current))
        active = [
            current
            for previous, current in unconverged
            if current.cost < max(best.cost, previous.cost * (1 - _MIN_IMPROVEMENT))
        ]
        if not active:
            break
    if not best.centres:
        raise ConvergenceError(f"no start of k-means settled in {most_passes} passes")
    return best


def _run_lloyd_iteration(
    points: DataFrame, features: Sequence[str], states: list[_ClusteringState]
) -> list[_ClusteringState]:
    """Reassign points to the nearest mean of each state, in a single pass over the data."""
    num_centroids = len(states[0].means)
    clusters = (
        _explode_by_start(points, [(state.centres, state.means) for state in states])
        .selectExpr(
            "*",
            f"{_nearest_centroid_sql('own[0]', features, num_centroids)} AS earlier",
            f"{_nearest_centroid_sql('own[1]', features, num_centroids)} AS cluster",
        )
        .groupBy("start", "cluster")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("count_if(cluster != earlier) AS moved"),
            F.array(
                *[
                    F.expr(f"sum(floor({name} * {_FIXED_POINT_SCALE}))")
                    for name in features
                ]
            ).alias("sums"),
            F.expr(" + ".join(f"var_pop({name})" for name in features)).alias(
                "variance"
            ),
        )
        .collect()
    )
    return [
        _build_clustering_state(
            state.means, sorted(row for row in clusters if row.start == start)
        )
        for start, state in enumerate(states)
    ]


def _build_clustering_state(
    centroids: Centroids, clusters: list[Row]
) -> _ClusteringState:
    cost = sum(cluster.size * cluster.variance for cluster in clusters)
    return _ClusteringState(
        centres=centroids,
        means=[
            [total / _FIXED_POINT_SCALE / cluster.size for total in cluster.sums]
            for cluster in clusters
        ],
        # Six significant digits are enough to compare runs and do not depend on summation order.
        cost=float(f"{cost:.6g}"),
        moved=sum(cluster.moved for cluster in clusters)
        / sum(cluster.size for cluster in clusters),
    )
