"""Behavioural segmentation of buyers, using k-means on recency, frequency and revenue.

MLlib's k-means initialises from a sample that depends on partitioning, so its segments would differ
between runs. Here the initial centroids come from a coarse histogram of all buyers, and are then
refined with Lloyd's algorithm on the individual buyers.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.money import safe_divide
from cohortlab.models.convergence import passes
from cohortlab.operators import facts
from cohortlab.relational.lookups import collect_summary
from cohortlab.settings import SEED
from cohortlab.sources.scratch import materialize

FEATURES = {
    "z_recency": "recency_days",
    "z_purchases": "purchases",
    "z_revenue": "revenue",
}
BINS_PER_FEATURE = 40
NUM_INITIALISATIONS = 12
# K-means has converged when every centroid coordinate shifts by less than this, in standard deviations.
CONVERGENCE_TOLERANCE = 0.005
# Means are rounded to this many decimals because further digits depend on the order of summation.
_DECIMALS = 9


def _standardise_features(buyers: DataFrame) -> DataFrame:
    """Standardise the features and add each buyer's histogram ``cell``."""
    stats = [
        F.struct(F.avg(feature), F.stddev_pop(feature), F.min(feature), F.max(feature))
        for feature in FEATURES
    ]
    z_scores, cell = {}, F.lit(0)
    for feature, (mean, stddev, low, high) in zip(FEATURES, buyers.agg(*stats).first()):
        if low == high:
            z_scores[feature] = F.lit(0.0)
        else:
            z_scores[feature] = (F.col(feature) - round(mean, _DECIMALS)) / float(
                f"{stddev:.{_DECIMALS}g}"
            )
            cell = cell * (BINS_PER_FEATURE + 1) + F.floor(
                (F.col(feature) - low) / (high - low) * BINS_PER_FEATURE
            )
    return buyers.withColumns({**z_scores, "cell": cell})


def _centroid() -> Column:
    return F.array(*(F.round(F.avg(feature), _DECIMALS) for feature in FEATURES)).alias(
        "point"
    )


def _initialise_centroids(
    points: DataFrame, num_segments: int, seed: int
) -> np.ndarray:
    """Return the best centroids from several k-means++ runs on the histogram cells, weighted by buyer count."""
    cells = sorted(
        collect_summary(
            points.groupBy("cell").agg(_centroid(), F.count("*").alias("buyers"))
        )
    )
    cell_means = np.array([cell.point for cell in cells])
    weights = np.array([cell.buyers for cell in cells])
    if len(cells) <= num_segments:
        return cell_means
    rng = np.random.default_rng(seed)

    def sq_distances(centroids: np.ndarray) -> np.ndarray:
        return sum(
            (cell_means[:, [dim]] - centroids[:, dim]) ** 2
            for dim in range(len(FEATURES))
        )

    def fit_once() -> np.ndarray:
        centroids = cell_means[[rng.choice(len(cell_means), p=weights / weights.sum())]]
        while len(centroids) < num_segments:
            costs = weights * sq_distances(centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    cell_means[rng.choice(len(cell_means), p=costs / costs.sum())],
                ]
            )
        for _ in passes("The starting centres"):
            member_weights = (
                np.eye(num_segments)[sq_distances(centroids).argmin(axis=1)].T * weights
            )
            sizes = member_weights.sum(axis=1, keepdims=True)
            centroids, previous = (
                np.where(
                    sizes > 0,
                    member_weights @ cell_means / np.maximum(sizes, 1),
                    centroids,
                ),
                centroids,
            )
            if np.array_equal(centroids, previous):
                break
        return centroids

    return min(
        (fit_once() for _ in range(NUM_INITIALISATIONS)),
        key=lambda centroids: weights @ sq_distances(centroids).min(axis=1),
    )


def _squared_distances(centroids: np.ndarray) -> Column:
    """Return an array column of a buyer's squared distance to each centroid."""
    squares = [
        [
            f"pow({feature} - ({value!r}D), 2)"
            for feature, value in zip(FEATURES, centroid)
        ]
        for centroid in centroids.tolist()
    ]
    return F.array(*(F.expr(" + ".join(terms)) for terms in squares))


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the 1-based index of each buyer's nearest centroid and the squared distance to it."""
    with_distances = points.withColumn(
        "distances", _squared_distances(centroids)
    ).withColumn("distance", F.array_min("distances"))
    return with_distances.withColumn(
        "centre_no", F.array_position("distances", F.col("distance"))
    )


def _run_kmeans(
    points: DataFrame, centroids: np.ndarray, num_segments: int
) -> tuple[np.ndarray, list[int]]:
    """Run Lloyd's algorithm. Return the centroids and the non-empty cluster numbers by ascending mean revenue."""
    mean_revenue = safe_divide(F.sum("revenue"), F.count("*")).alias("mean_revenue")
    for _ in passes("The segments"):
        previous = centroids
        assigned = _assign_clusters(points, centroids)
        clusters = sorted(
            collect_summary(
                assigned.groupBy("centre_no").agg(_centroid(), mean_revenue)
            )
        )
        centroids = np.array([cluster.point for cluster in clusters])
        if len(clusters) < num_segments:
            distance, *farthest_point = assigned.agg(
                F.max(F.struct("distance", *FEATURES))
            ).first()[0]
            if distance > 10**-_DECIMALS:
                centroids = np.vstack([centroids, farthest_point])
        if (
            centroids.shape == previous.shape
            and np.abs(centroids - previous).max() < CONVERGENCE_TOLERANCE
        ):
            break
    return previous, [
        cluster.centre_no
        for cluster in sorted(clusters, key=lambda cluster: cluster.mean_revenue)
    ]


def buyer_segments(
    orders: DataFrame, as_of: date, num_segments: int = 6, seed: int = SEED
) -> DataFrame:
    """Assign each buyer to a segment. Segments are numbered by ascending mean revenue."""
    buyers = facts.buyer_rfm(orders, as_of)
    log_features = {
        feature: F.log1p(F.greatest(measure, F.lit(0)))
        for feature, measure in FEATURES.items()
    }
    points = _standardise_features(materialize(buyers.withColumns(log_features)))
    centroids = _initialise_centroids(points, num_segments, seed)
    if len(centroids) == 0:
        return buyers.withColumn("segment_no", F.lit(1))
    centroids, clusters_by_revenue = _run_kmeans(points, centroids, num_segments)
    segment_no = F.array_position(F.lit(clusters_by_revenue), F.col("centre_no")).cast(
        "int"
    )
    return _assign_clusters(points, centroids).select(
        *buyers.columns, segment_no.alias("segment_no")
    )
