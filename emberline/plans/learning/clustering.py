"""Deterministic k-means for sparse points with any number of features.

Points and centroids are both stored with one row per feature, and each Lloyd iteration joins on the feature.
The entries are partitioned by point once and cached. Centroid values for the most frequent features are
broadcast, so only the entries of the remaining features are shuffled.
Apart from that bounded broadcast, only a few values per pair of clusters are collected to the driver.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.operators.skew import skew_join, repartition_for_grouping
from emberline.sources.scratch import materialize, release

_MAX_STEPS = 100

# Convergence threshold: stop once at most this fraction of the points would be reassigned.
_SETTLED_SHARE = 0.03

# Initialization seeds _OVERSAMPLING * k clusters, spread over _SEEDING_STEPS iterations.
_OVERSAMPLING = 3
_SEEDING_STEPS = 3

# Maximum number of centroid values broadcast per iteration, regardless of the number of features.
_BROADCAST_MEANS = 1_000_000

# Fixed-point scale factor for deterministic sums.
_UNITS = 2**40


class _PartitionedEntries(NamedTuple):
    """All cached entries (``by_point``), the most frequent features (``common``) and the other entries (``rare``)."""

    by_point: DataFrame
    common: DataFrame
    rare: DataFrame
    rare_count: int


def k_means(
    entries: DataFrame, k: int, seed: int, by_angle: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Cluster the sparse points in ``entries`` (``point``, ``feature``, ``value``). Values must be in [0, 1].

    Returns each ``point`` with its ``cluster``, and the ``mean`` per ``cluster`` and ``feature``. Clusters are
    numbered from 0. There are fewer than ``k`` only if there are fewer than ``k`` distinct points. ``by_angle``
    selects spherical k-means, which expects unit-length points and normalizes the centroids too.

    As in k-means++, each empty cluster is seeded with a point sampled in proportion to its squared distance from
    the nearest centroid. Clusters are oversampled and then merged to reduce sensitivity to initialization.
    """
    materialized = materialize(entries)
    by_point = (
        repartition_for_grouping(materialized, "point", row_count=materialized.count())
        .sortWithinPartitions("point")
        .persist()
    )
    try:
        partitioned = _split_by_frequency(
            by_point, _BROADCAST_MEANS // (_OVERSAMPLING * k)
        )
        squared_norms = by_point.groupBy("point").agg(
            _deterministic_sum(F.pow("value", 2)).alias("squared_length")
        )
        points = materialize(
            squared_norms.withColumns(
                {"cluster": F.lit(0), "distance": F.lit(1.0), "moved": F.lit(True)}
            )
        )
        points = _run_lloyd_iterations(
            partitioned, points, _OVERSAMPLING * k, seed, by_angle, _SEEDING_STEPS + 1
        )
        points = _run_lloyd_iterations(
            partitioned,
            _merge_clusters(by_point, points, k),
            k,
            seed,
            by_angle,
            _MAX_STEPS,
        )
    finally:
        by_point.unpersist()
    return points.select("point", "cluster"), _compute_centroids(materialized, points)


def _split_by_frequency(
    by_point: DataFrame, max_common_features: int
) -> _PartitionedEntries:
    top_features = (
        by_point.groupBy("feature")
        .count()
        .orderBy(F.desc("count"), "feature")
        .limit(max_common_features)
    )
    common_features = F.broadcast(materialize(top_features.select("feature")))
    rare_entries = materialize(by_point.join(common_features, "feature", "left_anti"))
    return _PartitionedEntries(
        by_point, common_features, rare_entries, rare_entries.count()
    )


def _run_lloyd_iterations(
    entries: _PartitionedEntries,
    points: DataFrame,
    k: int,
    seed: int,
    by_angle: bool,
    max_iter: int,
) -> DataFrame:
    """Run Lloyd's algorithm until it converges with ``k`` non-empty clusters, or every point equals its centroid."""
    (used_clusters,) = points.agg(F.collect_set("cluster")).first()
    for _ in range(max_iter):
        empty_clusters = sorted(set(range(k)) - set(used_clusters))
        seeds = (
            _sample_seed_points(
                points, empty_clusters[: math.ceil(k / _SEEDING_STEPS)], seed
            )
            if empty_clusters
            else points.limit(0)
        )
        centroids = materialize(
            _compute_centroids(entries.by_point, points.unionByName(seeds))
        )
        reassigned = materialize(_assign_clusters(points, entries, centroids, by_angle))
        agg_exprs = (
            F.count("*"),
            F.count_if("moved"),
            F.count_if(F.col("distance") > 0),
            F.collect_set("cluster"),
        )
        point_count, moved_count, off_centroid_count, used_clusters = reassigned.agg(
            *agg_exprs
        ).first()
        if not empty_clusters and moved_count <= _SETTLED_SHARE * point_count:
            release(reassigned, centroids)
            break
        release(points, centroids)
        points = reassigned
        if not off_centroid_count:
            break
    return points


def _merge_clusters(entries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Repeatedly merge the pair of clusters that adds the least squared error (Ward's method) until ``k`` remain."""
    cluster_sizes = dict(points.groupBy("cluster").count().collect())
    centroids = _compute_centroids(entries, points)
    by_pair = centroids.join(
        centroids.toDF("other", "feature", "others_mean"), "feature"
    ).groupBy("cluster", "other")
    dot_products = np.zeros((max(cluster_sizes, default=0) + 1,) * 2)
    for i, j, dot_product in by_pair.agg(
        _deterministic_sum(F.col("mean") * F.col("others_mean"))
    ).collect():
        dot_products[i, j] = dot_product

    # One row per merged cluster, holding its point count from each original cluster.
    membership = np.diag(
        [cluster_sizes.get(cluster, 0) for cluster in range(len(dot_products))]
    ).astype(float)[sorted(cluster_sizes) or [0]]
    while len(membership) > k:
        sizes = membership.sum(axis=1)
        gram = membership @ dot_products @ membership.T / np.outer(sizes, sizes)
        costs = (
            np.add.outer(gram.diagonal(), gram.diagonal()) - 2 * gram
        ) / np.add.outer(1 / sizes, 1 / sizes)
        np.fill_diagonal(costs, np.inf)
        i, j = np.unravel_index(costs.argmin(), costs.shape)
        membership[i] += membership[j]
        membership = np.delete(membership, j, axis=0)
    return points.withColumn(
        "cluster", F.lit(membership.argmax(axis=0).tolist())[F.col("cluster")]
    )


def _deterministic_sum(value: Column) -> Column:
    """Sum in fixed point, so that row order has no effect and identical points get identical results."""
    return (
        F.sum(F.rint(value * _UNITS).cast("long").cast("decimal(20, 0)")).cast("double")
        / _UNITS
    )


def _sample_seed_points(points: DataFrame, clusters: list[int], seed: int) -> DataFrame:
    uniform = (
        F.pmod(F.xxhash64(F.lit(seed), F.lit(clusters[0]), "point"), F.lit(2**40)) + 1
    ) / 2**40
    sampling_key = -F.log(uniform) / F.col("distance")
    sampled = (
        points.where(F.col("distance") > 0)
        .orderBy(sampling_key, "point")
        .limit(len(clusters))
    )
    return sampled.withColumn(
        "cluster",
        F.element_at(F.lit(clusters), F.row_number().over(Window.orderBy("point"))),
    )


def _compute_centroids(entries: DataFrame, points: DataFrame) -> DataFrame:
    assigned_entries = entries.join(points.select("point", "cluster"), "point")
    sums = assigned_entries.groupBy("cluster", "feature").agg(
        _deterministic_sum(F.col("value")).alias("sum")
    )
    with_counts = sums.join(F.broadcast(points.groupBy("cluster").count()), "cluster")
    return with_counts.select(
        "cluster", "feature", (F.col("sum") / F.col("count")).alias("mean")
    )


def _assign_clusters(
    points: DataFrame,
    entries: _PartitionedEntries,
    centroids: DataFrame,
    by_angle: bool,
) -> DataFrame:
    """Assign each point to its nearest ``cluster``, with the squared ``distance`` and a ``moved`` flag."""
    squared_norms = dict(
        centroids.groupBy("cluster").agg(_deterministic_sum(F.pow("mean", 2))).collect()
    ) or {0: 1.0}
    clusters = range(max(squared_norms) + 1)
    squared_norm_array = F.lit(
        [squared_norms.get(cluster, 1.0) for cluster in clusters]
    )

    def build_candidate(scaled_product: Column, cluster: Column) -> Column:
        dot_product = scaled_product / _UNITS
        squared_norm = squared_norm_array[cluster]
        excess = (
            1 - 2 * dot_product / F.sqrt(squared_norm)
            if by_angle
            else squared_norm - 2 * dot_product
        )
        return F.when(
            scaled_product.isNotNull(),
            F.struct(excess.alias("excess"), cluster.alias("cluster")),
        )

    # Among the centroids that share no feature with a point, the one with the smallest norm is the nearest.
    min_norm_cluster = min(
        squared_norms, key=lambda cluster: (squared_norms[cluster], cluster)
    )
    disjoint_excess = F.lit(1.0 if by_angle else squared_norms[min_norm_cluster])
    best_overlapping = F.array_min(F.transform("products", build_candidate))
    best = F.least(
        best_overlapping,
        F.struct(
            disjoint_excess.alias("excess"), F.lit(min_norm_cluster).alias("cluster")
        ),
    )
    nearest = _with_dot_products(points, entries, centroids, clusters).withColumn(
        "best", best
    )
    return nearest.select(
        "point",
        "squared_length",
        F.col("best.cluster").alias("cluster"),
        F.round(F.col("squared_length") + F.col("best.excess"), 8).alias("distance"),
        (F.col("best.cluster") != F.col("cluster")).alias("moved"),
    )


def _with_dot_products(
    points: DataFrame,
    entries: _PartitionedEntries,
    centroids: DataFrame,
    clusters: range,
) -> DataFrame:
    """Add each point's fixed-point dot ``products`` with the centroids, null where they share no feature."""
    mean_maps = centroids.groupBy("feature").agg(
        F.map_from_entries(F.collect_list(F.struct("cluster", "mean"))).alias("of")
    )
    mean_array = F.transform(
        F.sequence(F.lit(0), F.lit(clusters[-1])),
        lambda cluster: F.try_element_at("of", cluster),
    )
    feature_means = mean_maps.select("feature", mean_array.alias("means"))
    dot_products = F.array(
        *(
            F.expr(f"sum(bigint(rint(value * means[{cluster}] * {_UNITS})))")
            for cluster in clusters
        )
    )

    common_entries = entries.by_point.join(
        F.broadcast(feature_means.join(entries.common, "feature", "left_semi")),
        "feature",
    )
    points = points.join(
        common_entries.groupBy("point").agg(dot_products.alias("products")),
        "point",
        "left",
    )
    if not entries.rare_count:
        return points
    rare_entries = repartition_for_grouping(
        skew_join(entries.rare, feature_means, "feature"),
        "point",
        row_count=entries.rare_count,
    )
    points = points.join(
        rare_entries.groupBy("point").agg(dot_products.alias("rest")), "point", "left"
    )
    combined = F.zip_with("products", "rest", lambda x, y: F.coalesce(x + y, x, y))
    return points.withColumn("products", F.coalesce(combined, "products", "rest"))
