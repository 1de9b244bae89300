"""Join and graph lookup steps of the reports, exposed as individual jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.missing import fill_null_struct
from emberline.operators.joins import (
    join_inspections,
    join_modes_to_models,
    join_names,
    join_stages,
    join_tenants,
)
from emberline.operators.ownership import get_building_vertices, build_parent_lookup
from emberline.operators.shaping import select_and_rename, build_struct
from emberline.period import DEFAULT_PERIOD, Period
from emberline.plans.facts import placements, vertices
from emberline.plans.reports.failure_modes import (
    FAILURE_MODE_KEYS,
    failure_mode_counts,
    inspected_model_counts,
)
from emberline.plans.reports.failure_rates import (
    deficiency_extract,
    device_extract,
    paired_counts,
)
from emberline.plans.reports.inventory import BUILDING_FIELDS, enrich_devices
from emberline.plans.reports.scope import GROUP, NAME_COLUMNS
from emberline.sources.scratch import materialize
from emberline.sources.tables import Source, Tables


def named_deficiencies(spark: SparkSession, source: Source) -> DataFrame:
    """Join deficiency rows to their customer and building names, dropping unmatched rows."""
    tables = Tables(spark, source)
    joined_df = join_names(tables.deficiencies, tables.customers, tables.buildings)
    return joined_df.select(*NAME_COLUMNS, *tables.deficiencies.columns)


def staged_deficiencies(spark: SparkSession, source: Source) -> DataFrame:
    """Join each deficiency from :func:`named_deficiencies` to its distinct stages."""
    deficiencies = named_deficiencies(spark, source).select("id", *GROUP).distinct()
    joined_df = join_stages(deficiencies, Tables(spark, source).deficiency_stages)
    return joined_df.select(*deficiencies.columns, "failure_types", "note")


def named_devices(spark: SparkSession, source: Source) -> DataFrame:
    """Join device rows to the customer name, building name and end date of their inspection."""
    tables = Tables(spark, source)
    inspections = join_names(tables.inspections, tables.customers, tables.buildings)
    return join_inspections(tables.devices, inspections).select(
        *NAME_COLUMNS, "end_date", *tables.devices.columns
    )


def tenant_devices(spark: SparkSession, source: Source) -> DataFrame:
    """Join registered devices to their tenant name, dropping unmatched devices."""
    tables = Tables(spark, source)
    return join_tenants(tables.v_devices, tables.tenants).select(
        "customer_name", *tables.v_devices.columns
    )


def device_parents(spark: SparkSession, source: Source) -> DataFrame:
    """Return the parent of each registered device that has one."""
    tables = Tables(spark, source)
    parents = build_parent_lookup(
        tables.owns, vertices(tables), get_building_vertices(vertices(tables))
    )
    return parents.join(tables.v_devices, "_id", "left_semi").select("_id", "parent.*")


def device_buildings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ancestor building and its depth for each registered device that has one within two hops."""
    tables = Tables(spark, source)
    joined_df = tables.v_devices.join(placements(tables), "_id")
    return select_and_rename(
        joined_df, {"_id": "_id", **BUILDING_FIELDS, "depth": "depth"}
    )


def device_buildings_or_unknown(spark: SparkSession, source: Source) -> DataFrame:
    """Return the building of every registered device, defaulting to ``unknown`` when none is found."""
    tables = Tables(spark, source)
    buildings = placements(tables).select(
        "_id", build_struct(BUILDING_FIELDS).alias("building")
    )
    building_or_unknown = fill_null_struct(F.col("building"), BUILDING_FIELDS.values())
    return (
        tables.v_devices.join(buildings, "_id", "left")
        .withColumn("shown", building_or_unknown)
        .select("_id", "shown.*")
    )


def device_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return the 16 inventory columns for devices with a building, without filtering by customer or model."""
    tables = Tables(spark, source)
    return enrich_devices(tables, join_tenants(tables.v_devices, tables.tenants))


def failure_and_device_counts(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the failure and device counts used to compute each failure rate."""
    tables = Tables(spark, source)
    return paired_counts(
        deficiency_extract(tables, period), device_extract(tables, period)
    )


def modes_with_candidate_models(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the failure-mode report rows with the columns it omits: device description and both counts."""
    modes = (
        failure_mode_counts(spark, source, period=period)
        .where(~F.col("is_total"))
        .drop("is_total")
    )
    models = (
        inspected_model_counts(spark, source, period=period)
        .where(~F.col("is_total"))
        .drop("is_total")
    )
    joined_df = join_modes_to_models(
        materialize(modes), materialize(models), GROUP, FAILURE_MODE_KEYS
    )
    return joined_df.select(
        "row_id", *modes.columns, "manufacturer", "model", "device_count"
    )
