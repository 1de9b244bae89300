"""Depth-limited traversals of the ownership graph to find a device's parent and building.

Each hop is aggregated to one row per owned vertex before the next, so duplicate edges and multiple
owners never cause fan-out, and the depth limit guarantees termination on cycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.filters import vertex_type_filter
from emberline.operators.shaping import build_struct, union_all
from emberline.operators.skew import skew_join
from emberline.sources.scratch import materialize

BUILDING_VERTEX_TYPE = "buildings"

# Maps parent vertex attributes to inventory column names.
PARENT_FIELDS = {
    "instance_id": "parent_device_id",
    "manufacturer": "parent_device_manufacturer",
    "make": "parent_device_make",
    "model": "parent_device_model",
    "type": "parent_device_type",
    "serial": "parent_device_serial",
}


def union_vertices(v_devices: DataFrame, v_buildings: DataFrame) -> DataFrame:
    """Union both vertex collections, filling missing attributes with nulls."""
    return union_all([v_devices, v_buildings])


def get_building_vertices(vertices: DataFrame) -> DataFrame:
    """Return the building vertices, identified by type regardless of their source collection.

    The result is materialized because the planner cannot estimate how selective the filter is.
    """
    return materialize(
        vertex_type_filter(vertices, BUILDING_VERTEX_TYPE).select("_id", "_key", "name")
    )


def build_parent_lookup(
    edges: DataFrame, vertices: DataFrame, buildings: DataFrame
) -> DataFrame:
    """Map each ``_id`` to its ``parent``, a direct non-building owner in ``edges``. Ids without one are omitted.

    If there are several, the smallest id is used. An owner with no matching vertex yields a struct of nulls.
    """
    building_ids = buildings.select(F.col("_id").alias("_from"))
    non_building_edges = skew_join(
        edges, building_ids, "_from", "left_anti"
    ).withColumnRenamed("_to", "_id")
    parents = non_building_edges.groupBy("_id").agg(F.min("_from").alias("_from"))
    parent_attributes = vertices.withColumnRenamed("_id", "_from")
    enriched_parents = skew_join(
        parents, parent_attributes, "_from", "left", skewed_like=edges
    )
    return enriched_parents.select("_id", build_struct(PARENT_FIELDS).alias("parent"))


def ancestor_lookup(
    edges: DataFrame,
    targets: DataFrame,
    max_depth: int = 2,
    last_edges: DataFrame | None = None,
) -> DataFrame:
    """Map each ``_id`` to its nearest ancestor in ``targets`` within ``max_depth`` hops. Ids without one are omitted.

    Returns the ``depth`` and the ancestor's ``ancestor_id``, ``ancestor_key`` and ``ancestor_name``.
    Ties are broken by the smallest id. Paths may pass through any id, even one with no matching vertex.
    To restrict the lookup to a subset of vertices, pass their incoming edges as ``last_edges``.
    """
    ancestor_fields = {
        "depth": "depth",
        "_id": "ancestor_id",
        "_key": "ancestor_key",
        "name": "ancestor_name",
    }
    targets = targets.withColumn("depth", F.lit(0)).select(
        "_id", build_struct(ancestor_fields).alias("ancestor")
    )

    def propagate_to_children(owners: DataFrame, hop_edges: DataFrame) -> DataFrame:
        children = skew_join(
            hop_edges, owners.withColumnRenamed("_id", "_from"), "_from"
        )
        child_ancestor = F.col("ancestor").withField(
            "depth", F.col("ancestor.depth") + 1
        )
        return children.select(
            F.col("_to").alias("_id"), child_ancestor.alias("ancestor")
        )

    def select_nearest(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy("_id").agg(F.min("ancestor").alias("ancestor"))

    visited = targets
    for _ in range(max_depth - 1):
        visited = select_nearest(
            targets.unionByName(propagate_to_children(visited, edges))
        )
    return select_nearest(
        propagate_to_children(visited, edges if last_edges is None else last_edges)
    ).select("_id", "ancestor.*")
