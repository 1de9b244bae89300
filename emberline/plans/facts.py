"""Shared views of the input tables, used by many jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.device_types import normalize_type_rate, singularize_type
from emberline.operators.filters import date_range_filter, in_key_range, drop_nulls
from emberline.operators.joins import join_inspections
from emberline.operators.ownership import (
    union_vertices,
    ancestor_lookup,
    get_building_vertices,
)
from emberline.operators.skew import repartition_for_grouping
from emberline.period import Period
from emberline.sources.tables import Tables

# A deficiency references a building and a device type, never a device, so rates are computed at this grain.
BUILDING_TYPE_KEYS = ["building_id", "device_type"]

# A site is a (customer, building) pair, because a few buildings move between customers.
SITE_KEYS = ["tenant_id", "building_id"]


def failures(tables: Tables, *columns: str, period: Period | None = None) -> DataFrame:
    """Select ``columns`` from deficiencies, dropping rows with nulls in them and normalizing ``device_type``."""
    deficiencies = drop_nulls(tables.deficiencies, *columns)
    if period:
        deficiencies = date_range_filter(deficiencies, "last_updated_at", period)
    return deficiencies.withColumn(
        "device_type", normalize_type_rate("device_type")
    ).select(*columns)


def sightings(tables: Tables, *columns: str, period: Period | None = None) -> DataFrame:
    """Select ``columns`` from inspected devices, dropping rows with nulls in them and normalizing ``device_type``.

    ``tenant_id``, ``building_id`` and ``end_date`` come from the inspection that recorded the device.
    """
    devices, inspections = (
        tables.devices.withColumnRenamed("type", "device_type"),
        tables.inspections,
    )
    if period:
        # Inspection ids tend to increase over time, so an id range filter skips device files for short periods.
        inspections = date_range_filter(inspections, "end_date", period)
        devices = devices.where(in_key_range("inspection_id", inspections))
    # The join strategy depends on the size of the inspections, so prune unused columns first.
    inspections = inspections.select(
        "id", *(column for column in columns if column not in devices.columns)
    )
    inspected_devices = drop_nulls(join_inspections(devices, inspections), *columns)
    return inspected_devices.withColumn(
        "device_type", singularize_type("device_type")
    ).select(*columns)


def raised(tables: Tables, *keys: str) -> DataFrame:
    """Return one row per ``keys`` and deficiency ``id``, with the earliest update time as ``raised_at``."""
    updates = failures(tables, *keys, "id", "last_updated_at")
    return (
        repartition_for_grouping(updates, *keys, "id")
        .groupBy(*keys, "id")
        .agg(F.min("last_updated_at").alias("raised_at"))
    )


def distinct_notes(tables: Tables) -> DataFrame:
    """Return each distinct ``note``, with the number of stages that have it as ``stage_count``."""
    return (
        drop_nulls(tables.deficiency_stages, "note")
        .groupBy("note")
        .agg(F.count("*").alias("stage_count"))
    )


def vertices(tables: Tables) -> DataFrame:
    """Return all vertices of the ownership graph."""
    return union_vertices(tables.v_devices, tables.v_buildings)


def placements(tables: Tables) -> DataFrame:
    """Map each vertex to its building, if it has one within two ownership edges."""
    return ancestor_lookup(tables.owns, get_building_vertices(vertices(tables)))
