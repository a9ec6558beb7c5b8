"""User segmentation by k-means over the normalized vectors of all users."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.draws import uniform
from starweave.functions.vectors import norm, scale_vector
from starweave.sources.scratch import materialize

logger = logging.getLogger(__name__)

Centroids = list[list[float]]

# Normalized vectors within this squared distance are treated as identical.
_DISTANCE_TOLERANCE = 1e-12


def cluster_users(
    users: DataFrame, rank: int, n_segments: int, seed: int, min_gain: float = 0.005
) -> DataFrame:
    """Cluster users by vector direction and return ``id, vector, segment, centre``.

    ``centre`` is the mean normalized vector of the segment. Each iteration is one aggregation that
    returns a row per segment. Iteration stops when the next step would reduce the sum of squared
    distances by less than the fraction ``min_gain``. Fewer than ``n_segments`` segments are
    returned only if there are too few distinct directions.
    """
    inverse_norm = F.coalesce(
        F.try_divide(F.lit(1.0), norm(F.col("vector"))), F.lit(0.0)
    )
    unit_vector = scale_vector(F.col("vector"), inverse_norm).alias("taste")
    points = materialize(users.select("id", "vector", unit_vector))
    centroids = _add_missing_centroids(points, [], n_segments, seed) or [[0.0] * rank]
    means, cost = _run_kmeans_step(points, centroids)
    while means:
        next_centroids = _add_missing_centroids(points, means, n_segments, seed)
        next_means, next_cost = _run_kmeans_step(points, next_centroids)
        logger.info("%d segments: cost %.6g", len(next_means), next_cost)
        if (
            len(means) == len(next_centroids)
            and next_cost >= cost * (1 - min_gain) - _DISTANCE_TOLERANCE
        ):
            break
        centroids = next_centroids
        means = next_means
        cost = next_cost
    segmented = points.select(
        "id", "vector", _nearest_centroid(centroids)["segment"].alias("segment")
    )
    return segmented.withColumn("centre", F.lit(means or centroids)[F.col("segment")])


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``segment``."""
    candidates = []
    for segment, centroid in enumerate(centroids):
        distance = " + ".join(
            f"pow(taste[{axis}] - ({x!r}D), 2)" for axis, x in enumerate(centroid)
        )
        candidates.append(f"struct({distance} AS distance, {segment} AS segment)")
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _run_kmeans_step(
    points: DataFrame, centroids: Centroids
) -> tuple[Centroids, float]:
    """Return the means of the non-empty segments and the within-cluster sum of squares."""
    components = [F.col("taste")[axis] for axis in range(len(centroids[0]))]
    by_segment = points.groupBy(
        _nearest_centroid(centroids)["segment"].alias("segment")
    )
    cost = F.count("*") * sum(map(F.var_pop, components))
    rows = sorted(by_segment.agg(F.array(*map(F.avg, components)), cost).collect())
    return [mean for _, mean, _ in rows], sum(cost for _, _, cost in rows)


def _add_missing_centroids(
    points: DataFrame, centroids: Centroids, n_segments: int, seed: int
) -> Centroids:
    """Add centroids by k-means++ sampling, weighted by squared distance to the nearest centroid."""
    while len(centroids) < n_segments:
        distance = _nearest_centroid(centroids)["distance"] if centroids else F.lit(1.0)
        sampling_key = -F.log(uniform("id", seed, f"centre {len(centroids)}")) / F.col(
            "distance"
        )
        candidates = points.withColumn("distance", distance).filter(
            F.col("distance") > _DISTANCE_TOLERANCE
        )
        sampled = candidates.agg(
            F.min(F.struct(sampling_key.alias("wait"), "taste"))
        ).first()[0]
        if sampled is None:
            break
        centroids = [*centroids, sampled.taste]
    return centroids
