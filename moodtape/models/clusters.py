"""K-means clustering of assets by risk and return."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count_if,
    expr,
    floor,
    lit,
    median,
    stddev_pop,
    when,
)

from moodtape.distributed.ordering import with_row_number
from moodtape.functions.numeric import clamp
from moodtape.functions.stats import varies
from moodtape.sources.scratch import materialize

Centroids = dict[int, tuple[float, float]]

_AXES = {"x": "risk", "y": "reward"}


class _IterationResult(NamedTuple):
    centres: Centroids
    moved: int
    groups_before: int


def risk_return_clusters(
    prices: DataFrame, num_clusters: int = 4, tolerance: float = 0.01
) -> DataFrame:
    """Run k-means on each symbol's standardised median volatility (``risk``) and median return (``reward``).

    Clusters are initialised as equal-sized risk quantiles, so the result is deterministic and never
    worse than that initial assignment. Iteration stops when the fraction of symbols closer to another
    centroid is at most ``tolerance``. Each iteration is one aggregation with a row per cluster.
    """
    medians = prices.groupBy("symbol").agg(
        median("volatility").alias("risk"), median("returns").alias("reward")
    )
    valid_medians = materialize(medians.filter(col("risk").isNotNull()))
    points, count = _standardise(with_row_number(valid_medians, ["risk", "symbol"]))

    cluster = floor((col("position") - 1) * num_clusters / max(count, 1)).cast("int")
    centroids = _update_centroids(points, cluster, cluster).centres
    while centroids:
        nearest_cluster = _nearest_centroid(centroids).cluster
        centroids, num_reassigned, num_previous_clusters = _update_centroids(
            points, cluster, nearest_cluster
        )
        centroids = _reseed_empty_clusters(points, centroids, num_clusters)
        if num_reassigned <= tolerance * count and num_previous_clusters >= len(
            centroids
        ):
            break
        cluster = nearest_cluster
    return points.select("symbol", "risk", "reward", cluster.alias("cluster"))


def _standardise(points: DataFrame) -> tuple[DataFrame, int]:
    """Add z-score columns ``x`` and ``y`` (0 for a constant feature) and return the points with their count."""
    stat_exprs = (
        array(avg(name), when(varies(name), stddev_pop(name)))
        for name in _AXES.values()
    )
    count, *axis_stats = points.agg(F.count("*"), *stat_exprs).first()
    for (axis, name), (mean, stddev) in zip(_AXES.items(), axis_stats):
        points = points.withColumn(
            axis, (col(name) - mean) / stddev if stddev else lit(0.0)
        )
    return points, count


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the nearest ``cluster`` and the ``distance`` to its centroid."""
    candidates = (
        f"struct(hypot(x - {x}D, y - {y}D) AS distance, {n} AS cluster)"
        for n, (x, y) in centroids.items()
    )
    return expr(f"array_min(array({', '.join(candidates)}))")


def _update_centroids(
    points: DataFrame, old_cluster: Column, new_cluster: Column
) -> _IterationResult:
    """Compute the centroids of the ``new_cluster`` assignment and compare it with ``old_cluster``."""
    means = (clamp(avg(axis), F.min(axis), F.max(axis)).alias(axis) for axis in _AXES)
    num_reassigned = count_if(col("before") != col("after")).alias("moved")
    assignments = points.withColumns({"before": old_cluster, "after": new_cluster})
    rows = (
        assignments.groupBy("after")
        .agg(*means, num_reassigned, collect_set("before").alias("origins"))
        .collect()
    )
    return _IterationResult(
        centres={row.after: (row.x, row.y) for row in rows},
        moved=sum(row.moved for row in rows),
        groups_before=len({cluster_id for row in rows for cluster_id in row.origins}),
    )


def _reseed_empty_clusters(
    points: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Reseed each empty cluster at the point farthest from its nearest centroid, if that distance is positive."""
    for cluster in sorted(set(range(num_clusters)) - centroids.keys()):
        distance = _nearest_centroid(centroids).distance
        farthest = (
            points.filter(distance > 0).orderBy(distance.desc(), "symbol").first()
        )
        if farthest is None:
            break
        centroids = centroids | {cluster: (farthest.x, farthest.y)}
    return centroids
