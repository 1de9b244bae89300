"""Survival analysis of device service life."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.operators.skew import skew_join, repartition_for_grouping
from emberline.plans.facts import BUILDING_TYPE_KEYS, sightings
from emberline.sources.scratch import materialize
from emberline.sources.tables import Source, Tables


def device_service_survival(
    spark: SparkSession, source: Source, *, removed_after_days: int = 730
) -> DataFrame:
    """Compute Kaplan-Meier curves by device type: the share still in service after each number of years.

    A device counts as removed once its building has been inspected more than ``removed_after_days``
    after it was last seen. Until then it may only have been skipped, so it is treated as censored.
    """
    observations = repartition_for_grouping(
        sightings(Tables(spark, source), "id", *BUILDING_TYPE_KEYS, "end_date"),
        "id",
        *BUILDING_TYPE_KEYS,
    )
    first_seen = F.min("end_date").cast("date")
    last_seen = F.max("end_date").cast("date")
    service_years = F.floor(F.datediff(last_seen, first_seen) / 365).cast("int")
    devices = observations.groupBy("id", *BUILDING_TYPE_KEYS).agg(
        last_seen.alias("last_day"), service_years.alias("service_years")
    )
    cohorts = materialize(
        devices.groupBy(*BUILDING_TYPE_KEYS, "last_day", "service_years").agg(
            F.count("*").alias("units")
        )
    )

    last_inspections = cohorts.groupBy("building_id").agg(
        F.max("last_day").alias("last_visit")
    )
    is_removed = F.datediff("last_visit", "last_day") > removed_after_days
    by_service_years = skew_join(cohorts, last_inspections, "building_id").groupBy(
        "device_type", "service_years"
    )
    outcomes = by_service_years.agg(
        F.sum(F.when(is_removed, F.col("units")).otherwise(0)).alias("removed"),
        F.sum(F.when(is_removed, 0).otherwise(F.col("units"))).alias("censored"),
    )

    type_window = Window.partitionBy("device_type")
    at_risk = F.sum(F.col("removed") + F.col("censored")).over(
        type_window.orderBy(F.desc("service_years"))
    )
    life_table = outcomes.select(
        "device_type", "service_years", at_risk.alias("at_risk"), "removed", "censored"
    )
    survival = F.product(1 - F.col("removed") / F.col("at_risk")).over(
        type_window.orderBy("service_years")
    )
    return life_table.withColumn("survival", survival)
