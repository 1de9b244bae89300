"""Detect devices recorded in the wrong building."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.skew import hashed, skew_join, repartition_for_grouping
from emberline.operators.summaries import most_common
from emberline.plans.facts import sightings
from emberline.sources.scratch import materialize
from emberline.sources.tables import Source, Tables


def misfiled_devices(spark: SparkSession, source: Source) -> DataFrame:
    """Return devices recorded in another building's inspections, which inflates the failure rate denominator.

    A device's home building is the one with the most inspections of that device, with ties broken by
    the smallest id. Returns one row for each other building in which the device appears.
    """
    inspected_devices = sightings(
        Tables(spark, source), "id", "building_id", "inspection_id"
    )
    by_device_building = repartition_for_grouping(
        inspected_devices, "id", "building_id"
    ).groupBy("id", "building_id")
    inspection_counts = materialize(
        by_device_building.agg(
            F.count_distinct("inspection_id").alias("inspection_count")
        )
    )
    by_device = repartition_for_grouping(
        inspection_counts, "id", row_count=inspection_counts.count()
    ).groupBy("id")
    home_buildings = by_device.agg(
        most_common("building_id", "inspection_count").alias("home_building_id"),
        F.max("inspection_count").alias("home_inspection_count"),
        F.count("*").alias("buildings"),
    )
    multi_building_devices = materialize(
        home_buildings.where(F.col("buildings") > 1).drop("buildings")
    )
    misfiled = skew_join(inspection_counts, hashed(multi_building_devices), "id").where(
        F.col("building_id") != F.col("home_building_id")
    )
    return misfiled.withColumnRenamed("id", "device_id")
