"""Peer groups of buildings with similar equipment, for fair comparison of failure rates."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.operators.shaping import select_and_rename, build_struct
from emberline.operators.similarity import PAIR_COLUMNS, jaccard, minhash_neighbours
from emberline.operators.skew import (
    skew_join,
    repartition_by_hash,
    repartition_for_grouping,
)
from emberline.plans.facts import BUILDING_TYPE_KEYS, sightings
from emberline.plans.learning.clustering import k_means
from emberline.sources.scratch import materialize
from emberline.sources.tables import Source, Tables


def building_segments(
    spark: SparkSession,
    source: Source,
    *,
    segments: int = 6,
    min_units: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Cluster buildings by device type distribution and compute each one's distance from its segment centroid.

    Each device type is one feature, whose value is that type's share of the building's devices.
    Buildings with fewer than ``min_units`` devices are excluded.
    """
    devices = repartition_for_grouping(
        sightings(Tables(spark, source), "id", *BUILDING_TYPE_KEYS)
    ).distinct()
    type_counts = materialize(devices.groupBy(*BUILDING_TYPE_KEYS).count())
    building_sizes = (
        type_counts.groupBy("building_id")
        .agg(F.sum("count").alias("unit_count"))
        .where(F.col("unit_count") >= min_units)
    )
    share = F.col("count") / F.col("unit_count")
    type_shares = materialize(
        skew_join(type_counts, building_sizes, "building_id").withColumn("share", share)
    )
    entries = select_and_rename(
        type_shares,
        {"building_id": "point", "device_type": "feature", "share": "value"},
    )
    assignments, _ = k_means(entries, segments, seed)
    assignments = assignments.toDF("building_id", "segment")

    members = skew_join(type_shares, assignments, "building_id")
    share_sums = members.groupBy("segment", "device_type").agg(
        F.sum("share").alias("shares")
    )
    centroids = share_sums.join(
        F.broadcast(assignments.groupBy("segment").count()), "segment"
    )
    centroids = centroids.select(
        "segment", "device_type", (F.col("shares") / F.col("count")).alias("mean")
    )

    # Each absent type contributes its squared mean, so start from the centroid's squared norm and adjust for the rest.
    squared_norm = F.sum(_decimal_square("mean")).over(Window.partitionBy("segment"))
    with_centroids = skew_join(
        members,
        materialize(centroids.withColumn("all_absent", squared_norm)),
        ["segment", "device_type"],
    )
    squared_distance = F.max("all_absent") + F.sum(
        _decimal_square(F.col("share") - F.col("mean")) - _decimal_square("mean")
    )
    distance = F.sqrt(F.greatest(squared_distance, F.lit(0.0)))
    return with_centroids.groupBy("building_id", "unit_count", "segment").agg(
        distance.alias("distance")
    )


def similar_buildings(
    spark: SparkSession,
    source: Source,
    *,
    min_models: int = 5,
    min_similarity: float = 0.4,
    seed: int = 0,
) -> DataFrame:
    """Find each building's approximate nearest neighbour by the Jaccard similarity of their device models.

    The MinHash candidate search is approximate, but the reported similarity is exact. The cost per building
    is logarithmic in the number of buildings.
    """
    products = sightings(Tables(spark, source), "building_id", "manufacturer", "model")
    equipment = products.select(
        F.col("building_id").alias("set_id"),
        F.xxhash64("manufacturer", "model").alias("item"),
    )
    equipment = materialize(repartition_for_grouping(equipment).distinct())
    eligible_buildings = (
        equipment.groupBy("set_id").count().where(F.col("count") >= min_models)
    )
    members = materialize(
        repartition_by_hash(
            skew_join(equipment, eligible_buildings, "set_id", "left_semi"), "set_id"
        )
    )

    num_bits = math.ceil(math.log2(max(eligible_buildings.count(), 256)))
    candidates = minhash_neighbours(
        members, orderings=4 * num_bits, hashes=num_bits // 2, seed=seed
    )
    similar_pairs = jaccard(candidates, members).where(
        F.col("similarity") >= min_similarity
    )

    directed_pairs = [
        build_struct({first: "building_id", second: "peer_id"})
        for first, second in (PAIR_COLUMNS, PAIR_COLUMNS[::-1])
    ]
    by_building = similar_pairs.select(
        F.inline(F.array(*directed_pairs)), "similarity"
    ).groupBy("building_id")
    best_matches = by_building.agg(
        F.max(F.struct("similarity", "peer_id")).alias("best")
    )
    return best_matches.select("building_id", "best.peer_id", "best.similarity")


def _decimal_square(share: Column | str) -> Column:
    """Square a share and cast it to decimal, so that equal terms cancel exactly regardless of row order."""
    return F.pow(share, 2).cast("decimal(26, 24)")
