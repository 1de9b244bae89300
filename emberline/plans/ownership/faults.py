"""Integrity checks for ownership graph errors that cause the inventory to drop or misassign devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.missing import UNKNOWN
from emberline.operators.filters import drop_unresolved, drop_nulls
from emberline.operators.graph import with_endpoint_values
from emberline.operators.ownership import get_building_vertices
from emberline.operators.shaping import select_and_rename
from emberline.operators.skew import skew_join
from emberline.plans.facts import placements, vertices
from emberline.sources.scratch import materialize
from emberline.sources.tables import Source, Tables


def unplaced_devices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the registered devices excluded from the inventory, each with the first ``reason`` that applies.

    The reasons are ``no_tenant``, ``no_owner`` (no incoming edge), ``owners_missing`` (none of its
    owners exists as a vertex), ``no_building`` (none within two hops) and ``unknown_building``.
    """
    tables = Tables(spark, source)
    valid_tenants = drop_unresolved(tables.tenants, ["_key"])
    tenants = valid_tenants.select(
        F.col("_key").alias("tenant_key"), F.lit(True).alias("has_tenant")
    )
    vertex_ids = vertices(tables).select(
        F.col("_id").alias("_from"), F.lit(True).alias("known")
    )
    by_device = skew_join(tables.owns, vertex_ids, "_from", "left").groupBy(
        F.col("_to").alias("_id")
    )
    owner_counts = by_device.agg(F.count("known").alias("known_owners"))

    devices = skew_join(tables.v_devices, tenants, "tenant_key", "left")
    devices = devices.join(owner_counts, "_id", "left").join(
        placements(tables), "_id", "left"
    )
    reason = (
        F.when(F.col("has_tenant").isNull(), "no_tenant")
        .when(F.col("known_owners").isNull(), "no_owner")
        .when(
            F.col("ancestor_id").isNull() & (F.col("known_owners") == 0),
            "owners_missing",
        )
        .when(F.col("ancestor_id").isNull(), "no_building")
        .when(F.col("ancestor_key") == UNKNOWN, "unknown_building")
    )
    return drop_nulls(
        devices.select("_id", "tenant_key", "instance_id", reason.alias("reason")),
        "reason",
    )


def ownership_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return devices with multiple candidate parents or buildings, of which the inventory must pick one.

    ``parents`` lists the direct non-building owners, and ``buildings`` the buildings one or two hops upstream.
    """
    tables = Tables(spark, source)
    buildings = (
        get_building_vertices(vertices(tables))
        .select("_id", F.lit(True))
        .toDF("owner", "is_building")
    )
    edges = select_and_rename(tables.owns, {"_to": "_id", "_from": "owner"})
    direct = skew_join(edges, buildings, "owner", "left").fillna(False)
    building_edges = (
        direct.where("is_building").withColumnRenamed("_id", "middle").distinct()
    )
    indirect = skew_join(
        edges.withColumnRenamed("owner", "middle"), building_edges, "middle"
    ).drop("middle")
    candidates = materialize(direct.unionByName(indirect).distinct())

    # Filter first, so lists are collected only for the few devices that have conflicts.
    conflict_ids = (
        candidates.groupBy("_id", "is_building")
        .count()
        .where(F.col("count") > 1)
        .select("_id")
    )
    devices = tables.v_devices.select("_id").join(conflict_ids, "_id", "left_semi")
    by_device = skew_join(candidates, devices, "_id", "left_semi").groupBy("_id")
    return by_device.agg(
        F.sort_array(
            F.collect_list(F.when(~F.col("is_building"), F.col("owner")))
        ).alias("parents"),
        F.sort_array(
            F.collect_list(F.when(F.col("is_building"), F.col("owner")))
        ).alias("buildings"),
    )


def ownership_edge_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate, dangling, self-loop and cross-tenant edges."""
    tables = Tables(spark, source)
    nodes = vertices(tables).select(
        F.col("_id").alias("node"), F.struct("tenant_key").alias("vertex")
    )
    flags = {
        "owner_missing": F.col("at_from").isNull(),
        "owned_missing": F.col("at_to").isNull(),
        "self_loop": F.col("_from") == F.col("_to"),
        "cross_tenant": F.coalesce(
            F.col("at_from.tenant_key") != F.col("at_to.tenant_key"), F.lit(False)
        ),
    }
    flagged = with_endpoint_values(tables.owns, nodes, "vertex", "left").withColumns(
        flags
    )
    edge_counts = flagged.groupBy("_from", "_to", *flags).agg(
        F.count("*").alias("copies")
    )
    return edge_counts.where((F.col("copies") > 1) | F.greatest(*flags)).select(
        "_from", "_to", "copies", *flags
    )
