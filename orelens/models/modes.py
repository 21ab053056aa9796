"""Cluster readings into fleet-wide operating modes, such as empty, reduced and full load."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelens.functions.measures import MACHINE_KEY
from orelens.models.power import select_load_points
from orelens.operators.skew import join_lookup
from orelens.scratch import materialize_to_parquet

# Relative throughput boundaries for the initial cluster assignment.
INITIAL_THRESHOLDS = (0.3, 0.85)

Centroid = tuple[float, float]


def operating_modes(
    readings: DataFrame, min_rows: int = 100, tolerance: float = 0.002
) -> DataFrame:
    """Return running readings, normalized by their machine's means, with a 1-based mode number.

    Uses k-means initialized from typical operator thresholds instead of random points, so the
    result is deterministic and never worse than those thresholds. The points are materialized
    once, and each iteration is one aggregation that returns a row per mode. It converges when an
    iteration would reassign at most a ``tolerance`` fraction of the rows.
    """
    points = materialize_to_parquet(_normalize_points(readings, min_rows))
    num_clusters = len(INITIAL_THRESHOLDS) + 1
    label = sum(
        (F.col("relative_tph") >= threshold).cast("int")
        for threshold in INITIAL_THRESHOLDS
    )
    centroids, _ = _update_centroids(points, label, label)
    while centroids:
        seeds = sorted(centroids.values())
        if len(seeds) < num_clusters:
            seeds += _farthest_point(points, seeds)
        next_label = _nearest_centroid(seeds)
        next_centroids, reassigned_fraction = _update_centroids(
            points, label, next_label
        )
        if reassigned_fraction <= tolerance and len(next_centroids) <= len(centroids):
            break
        label, centroids = next_label, next_centroids
    labels_by_load = F.lit(sorted(centroids, key=centroids.get)).cast("array<int>")
    return points.withColumn(
        "mode_no", F.array_position(labels_by_load, label).cast("int")
    )


def _normalize_points(readings: DataFrame, min_rows: int) -> DataFrame:
    points = select_load_points(readings)
    machine_means = (
        points.groupBy(*MACHINE_KEY)
        .agg(
            F.count("*").alias("rows"),
            F.avg("throughput_tph").alias("mean_tph"),
            F.avg("power_kw").alias("mean_kw"),
        )
        .filter((F.col("rows") >= min_rows) & (F.least("mean_tph", "mean_kw") > 0))
    )
    return join_lookup(points, machine_means, MACHINE_KEY).select(
        "equipment_id",
        "reading_ts",
        (F.col("throughput_tph") / F.col("mean_tph")).alias("relative_tph"),
        (F.col("power_kw") / F.col("mean_kw")).alias("relative_kw"),
    )


def _update_centroids(
    points: DataFrame, old_label: Column, new_label: Column
) -> tuple[dict[int, Centroid], float]:
    """Return the centroid for each new label and the fraction of points reassigned."""
    clusters = (
        points.withColumns({"old": old_label, "new": new_label})
        .groupBy("new")
        .agg(
            F.avg("relative_tph").alias("tph"),
            F.avg("relative_kw").alias("kw"),
            F.count("*").alias("rows"),
            F.count_if(F.col("old") != F.col("new")).alias("moved"),
        )
        .collect()
    )
    num_reassigned = sum(row.moved for row in clusters)
    num_rows = sum(row.rows for row in clusters)
    return {row.new: (row.tph, row.kw) for row in clusters}, num_reassigned / max(
        num_rows, 1
    )


def _squared_distances(centroids: Sequence[Centroid]) -> Column:
    sql_template = "pow(relative_tph - {}D, 2) + pow(relative_kw - {}D, 2)"
    return F.array(*(F.expr(sql_template.format(*centroid)) for centroid in centroids))


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    distances = _squared_distances(centroids)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _farthest_point(points: DataFrame, centroids: Sequence[Centroid]) -> list[Centroid]:
    """Return a seed for an empty cluster, or an empty list if every point lies on a centroid."""
    distance = F.array_min(_squared_distances(centroids))
    max_distance, tph, kw = points.agg(
        F.max(F.struct(distance, "relative_tph", "relative_kw"))
    ).first()[0]
    return [(tph, kw)] if max_distance > 0 else []
