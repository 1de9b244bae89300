"""Data quality checks for overcounted or undercounted devices in the device register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.text import normalize_text
from emberline.operators.filters import date_range_filter, in_key_range, drop_nulls
from emberline.operators.graph import connected_components
from emberline.operators.joins import join_inspections, join_names, join_tenants
from emberline.operators.skew import skew_join, repartition_for_grouping
from emberline.operators.summaries import count_per_side, union_sides
from emberline.period import DEFAULT_PERIOD, Period, add_months
from emberline.plans.facts import placements
from emberline.plans.reports.scope import GROUP, NAME_COLUMNS
from emberline.sources.scratch import materialize
from emberline.sources.tables import Source, Tables

# Shorter serial numbers, such as "N/A" or "0000", are placeholders.
MIN_SERIAL_LENGTH = 6


def inventory_inspection_reconciliation(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Reconcile registered devices with those inspected in the last 12 months, by customer, building and type.

    The two sources share no ids, so they are matched by name, ignoring case and surrounding whitespace.
    """
    tables = Tables(spark, source)
    trailing_year = Period(add_months(period.run_date, -12), period.run_date)
    normalized_names = {name: normalize_text(name) for name in NAME_COLUMNS}

    with_buildings = tables.v_devices.join(
        placements(tables).withColumnRenamed("ancestor_name", "building_name"), "_id"
    )
    registered = join_tenants(with_buildings, tables.tenants).withColumns(
        {**normalized_names, "device_type": normalize_text("type")}
    )
    recent_inspections = date_range_filter(
        tables.inspections, "end_date", trailing_year
    )
    inspections = join_names(
        recent_inspections, tables.customers, tables.buildings
    ).withColumns(normalized_names)
    devices = tables.devices.where(in_key_range("inspection_id", recent_inspections))
    inspected = join_inspections(devices, materialize(inspections)).withColumn(
        "device_type", normalize_text("type")
    )

    distinct_inspected = repartition_for_grouping(
        inspected.select(*GROUP, "id")
    ).distinct()
    sides = {"registered_count": registered, "inspected_count": distinct_inspected}
    counts = drop_nulls(
        union_sides(sides, GROUP).groupBy(*GROUP).agg(*count_per_side(sides))
    )
    return counts.withColumn(
        "difference", F.col("registered_count") - F.col("inspected_count")
    )


def duplicate_device_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group each customer's device records that share an instance id or serial number, directly or transitively.

    Records are never compared pairwise. Each points to the lowest id that shares its identifier (its ``leader``),
    and only records with two different leaders add an edge, which keeps the connected components graph small.
    """
    devices = drop_nulls(Tables(spark, source).v_devices, "tenant_key")
    serial = normalize_text("serial")
    valid_identifiers = F.array(
        F.nullif("instance_id", F.lit("")),
        F.when(F.length(serial) >= MIN_SERIAL_LENGTH, serial),
    )
    identifiers = drop_nulls(
        devices.select(
            "_id",
            "tenant_key",
            F.posexplode(valid_identifiers).alias("kind", "identifier"),
        )
    )

    match_keys = ["tenant_key", "kind", "identifier"]
    identifier_stats = identifiers.groupBy(*match_keys).agg(
        F.min("_id").alias("leader"), F.count("*").alias("records")
    )
    duplicate_identifiers = identifier_stats.where(F.col("records") > 1)
    by_record = skew_join(identifiers, duplicate_identifiers, match_keys).groupBy(
        "_id", "tenant_key"
    )
    record_edges = materialize(
        by_record.agg(F.min("leader").alias("_from"), F.max("leader").alias("_to"))
    )

    components = connected_components(record_edges).withColumnRenamed("node", "_from")
    labelled_records = skew_join(record_edges, components, "_from", "left").withColumn(
        "label", F.coalesce("label", "_from")
    )
    groups = labelled_records.groupBy("label").agg(
        F.min("_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return skew_join(labelled_records, groups, "label").select(
        "_id", "tenant_key", "group_id", "group_size"
    )
