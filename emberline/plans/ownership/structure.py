"""Unbounded-depth traversals of the ownership graph. Paths may include ids with no matching vertex."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.graph import (
    connected_components,
    propagate_nearest_labels,
    simplify_edges,
    strongly_connected_components,
    with_endpoint_values,
)
from emberline.operators.ownership import BUILDING_VERTEX_TYPE, get_building_vertices
from emberline.operators.reach import summarize_reachability
from emberline.operators.shaping import select_and_rename, union_all
from emberline.operators.skew import skew_join
from emberline.plans.facts import vertices
from emberline.sources.scratch import materialize
from emberline.sources.tables import Source, Tables


def building_at_any_depth(spark: SparkSession, source: Source) -> DataFrame:
    """Return each device's nearest building and its ``depth``, even beyond the inventory's two-hop limit.

    Ties are broken by the smallest building id. The building columns are null if no building is reachable.
    """
    tables = Tables(spark, source)
    buildings = get_building_vertices(vertices(tables))
    labels = buildings.select(
        F.col("_id").alias("via"), F.struct("_id", "name").alias("label")
    )
    edges = select_and_rename(tables.owns, {"_to": "node", "_from": "via"}).withColumn(
        "hops", F.lit(1)
    )
    nearest = propagate_nearest_labels(
        seeds=skew_join(edges, labels, "via").drop("via"),
        links=skew_join(edges, labels, "via", "left_anti"),
    )
    labeled_devices = tables.v_devices.join(
        nearest.withColumnRenamed("node", "_id"), "_id", "left"
    )
    return labeled_devices.select(
        "_id",
        F.col("label._id").alias("building_vertex"),
        F.col("label.name").alias("building_name"),
        F.col("hops").cast("int").alias("depth"),
    )


def ownership_components(spark: SparkSession, source: Source) -> DataFrame:
    """Compute connected components, to find those that have no building or span multiple tenants.

    Returns one row per vertex or edge endpoint. Each ``component`` is identified by its smallest node id.
    """
    tables = Tables(spark, source)
    is_building = (F.col("type") == BUILDING_VERTEX_TYPE).alias("is_building")
    vertex_attrs = vertices(tables).select(
        F.col("_id").alias("node"), "tenant_key", is_building
    )
    by_node = union_all(
        [vertex_attrs, _find_self_loops(tables.owns), connected_components(tables.owns)]
    ).groupBy("node")
    nodes = materialize(
        by_node.agg(
            _component_label_or_id(),
            F.max("tenant_key").alias("tenant_key"),
            F.bool_or("is_building").alias("is_building"),
        )
    )
    components = nodes.groupBy("label").agg(
        F.min("node").alias("component"),
        F.count("*").alias("node_count"),
        F.count_if("is_building").alias("building_count"),
        F.count_distinct("tenant_key").alias("tenant_count"),
    )
    return skew_join(nodes.select("node", "label"), components, "label").drop("label")


def ownership_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the nodes that directly or indirectly own themselves, with their cycle group.

    Each group is a strongly connected component, identified by its smallest node id.
    ``owned_from_outside`` is true if the group has an incoming edge from a node outside it.
    """
    edges = Tables(spark, source).owns
    by_node = union_all(
        [strongly_connected_components(edges), _find_self_loops(edges)]
    ).groupBy("node")
    nodes = materialize(
        by_node.agg(
            _component_label_or_id(), F.bool_or("owns_itself").alias("owns_itself")
        )
    )

    components = nodes.groupBy("label").agg(
        F.min("node").alias("cycle_group"),
        F.count("*").alias("group_size"),
        F.bool_or("owns_itself").alias("has_self_loop"),
    )
    cross_edges = with_endpoint_values(edges, nodes, "label", "left").where(
        ~F.col("at_from").eqNullSafe(F.col("at_to"))
    )
    externally_owned = cross_edges.select(
        F.col("at_to").alias("label"), F.lit(True).alias("owned_from_outside")
    ).distinct()
    is_cycle = (F.col("group_size") > 1) | F.col("has_self_loop")
    cycles = (
        components.where(is_cycle).join(externally_owned, "label", "left").fillna(False)
    )
    return skew_join(nodes, cycles, "label").select(
        "node", "cycle_group", "group_size", "owned_from_outside"
    )


def downstream_devices(spark: SparkSession, source: Source) -> DataFrame:
    """For each panel or other owning device, count the devices at any depth that its failure would affect.

    Each descendant counts once, at its minimum depth. Chains, trees and cycles are aggregated without
    materializing the transitive closure.
    """
    tables = Tables(spark, source)
    devices = tables.v_devices.select("_id")
    # Drop edges from non-device roots such as buildings, which would only make their devices appear shared.
    source_ids = devices.union(tables.owns.select("_to")).distinct().toDF("_from")
    edges = materialize(
        simplify_edges(skew_join(tables.owns, source_ids, "_from", "left_semi"))
    )
    edges_to_devices = skew_join(edges, devices.toDF("_to"), "_to", "left_semi")
    direct_counts = (
        edges_to_devices.groupBy("_from").count().toDF("_id", "direct_count")
    )
    totals = summarize_reachability(edges, devices.toDF("node")).toDF(
        "_id", "dependant_count", "max_depth"
    )
    owners = tables.v_devices.join(
        totals.join(direct_counts, "_id", "left").fillna(0), "_id"
    )
    return owners.select(
        "_id",
        "type",
        "model",
        "direct_count",
        "dependant_count",
        F.col("max_depth").cast("int"),
    )


def _find_self_loops(edges: DataFrame) -> DataFrame:
    self_loops = edges.where(F.col("_from") == F.col("_to"))
    return self_loops.select(
        F.col("_to").alias("node"), F.lit(True).alias("owns_itself")
    )


def _component_label_or_id() -> Column:
    """Aggregate a node's rows to its component label, falling back to the node id if it has no label."""
    return F.coalesce(F.max("label"), "node").alias("label")
