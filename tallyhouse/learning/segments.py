"""Customer segmentation using k-means on recency, frequency and monetary value (RFM).

Centroids are initialized from the five spend quintiles instead of random points, which MLlib's DataFrame API
does not support. The segments are therefore independent of input partitioning, and their within-cluster variance
never exceeds that of the quintiles. Each iteration is a single aggregation that returns five centroids.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_literal
from tallyhouse.sources.scratch import materialize

SEGMENTS = 5

_MEASURES = ("idle_days", "orders", "revenue")
_SCALED_COLUMNS = tuple(f"scaled_{measure}" for measure in _MEASURES)
# Means are rounded so that task completion order cannot change a label.
_ROUNDING_DIGITS = 9

Centroids = dict[int, list[float]]


def segment_buyers(
    scores: DataFrame, as_of: date, settled_share: float = 0.02
) -> DataFrame:
    """Assign each buyer in `rfm_scores` a `segment` from 0 to 4, returned with the clustering features.

    Iterates until at most `settled_share` of the buyers are closer to another centroid than to their own. Each
    iteration reduces within-cluster variance, ensuring convergence. Raises RuntimeError if rounding causes a cycle.
    """
    idle_days = F.greatest(F.datediff(date_literal(as_of), "last_order"), F.lit(0))
    buyers = scores.select(
        "customer_id",
        idle_days.alias("idle_days"),
        "orders",
        "revenue",
        "monetary_score",
    )
    points = materialize(_standardize_features(buyers))

    label = F.col("monetary_score") - 1
    centroids, _ = _update_centroids(points, label, label)
    centroid_history = []
    while centroids:
        if centroids in centroid_history:
            raise RuntimeError(
                f"the segments do not settle within a share of {settled_share}"
            )
        centroid_history.append(centroids)
        reseeded = _reseed_empty_clusters(points, centroids)
        next_label = _nearest_centroid(reseeded)
        next_centroids, reassigned_fraction = _update_centroids(
            points, next_label, label
        )
        if reassigned_fraction <= settled_share and len(reseeded) == len(centroids):
            break
        label, centroids = next_label, next_centroids
    return points.select("customer_id", *_MEASURES, label.alias("segment"))


def _standardize_features(buyers: DataFrame) -> DataFrame:
    """Add log-transformed features scaled to zero mean and unit variance. Constant features become 0."""
    log_features = [F.log1p(measure) for measure in _MEASURES]
    moments = buyers.agg(
        *[
            F.array(
                F.round(F.avg(value), _ROUNDING_DIGITS),
                F.round(F.stddev_pop(value), _ROUNDING_DIGITS),
            )
            for value in log_features
        ]
    ).first()
    return buyers.withColumns(
        {
            column: (value - mean) / stddev if stddev else F.lit(0.0)
            for column, value, (mean, stddev) in zip(
                _SCALED_COLUMNS, log_features, moments
            )
        }
    )


def _update_centroids(
    points: DataFrame, label: Column, old_label: Column
) -> tuple[Centroids, float]:
    """Return the centroid of each cluster and the fraction of points that were reassigned."""
    clusters = (
        points.select(
            *_SCALED_COLUMNS, label.alias("label"), old_label.alias("old_label")
        )
        .groupBy("label")
        .agg(
            F.array(
                *[
                    F.round(F.avg(column), _ROUNDING_DIGITS)
                    for column in _SCALED_COLUMNS
                ]
            ).alias("centre"),
            F.count("*").alias("members"),
            F.count_if(F.col("label") != F.col("old_label")).alias("moved"),
        )
        .collect()
    )
    reassigned_fraction = sum(row.moved for row in clusters) / max(
        sum(row.members for row in clusters), 1
    )
    return {row.label: row.centre for row in clusters}, reassigned_fraction


def _reseed_empty_clusters(points: DataFrame, centroids: Centroids) -> Centroids:
    """Reseed each empty cluster at the point farthest from its nearest centroid, unless that distance is negligible."""
    reseeded = dict(centroids)
    for label in sorted(set(range(SEGMENTS)) - set(centroids)):
        distance, *point = points.agg(
            F.max(F.struct(F.array_min(_squared_distances(reseeded)), *_SCALED_COLUMNS))
        ).first()[0]
        if distance > 10**-_ROUNDING_DIGITS:
            reseeded[label] = point
    return reseeded


def _squared_distances(centroids: Centroids) -> Column:
    """Return an array of squared distances to each centroid, ordered by label."""
    distance_exprs = [
        " + ".join(
            f"pow({column} - double('{value!r}'), 2)"
            for column, value in zip(_SCALED_COLUMNS, centroids[label])
        )
        for label in sorted(centroids)
    ]
    return F.expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    position = F.array_position(distances, F.array_min(distances)).cast("int")
    return F.element_at(F.lit(sorted(centroids)), position)
