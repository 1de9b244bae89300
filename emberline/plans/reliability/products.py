"""Product failure rates, inferred from deficiencies that identify only a building and a device type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.rates import per_hundred
from emberline.operators.filters import drop_nulls
from emberline.operators.joins import join_stages
from emberline.operators.skew import (
    skew_join,
    repartition_by_hash,
    repartition_for_grouping,
)
from emberline.plans.facts import BUILDING_TYPE_KEYS, failures, sightings
from emberline.sources.scratch import materialize
from emberline.sources.tables import Source, Tables

PRODUCT_KEYS = ["device_type", "manufacturer", "model"]


def model_failure_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate failures per product and failure type, attributing each failure equally to its candidate devices.

    Candidates are the devices with the deficiency's type and building; failures with no candidates are
    dropped. ``unit_count`` is the product's device count across all buildings.
    """
    tables = Tables(spark, source)
    inventory = _count_units_per_building(tables)
    failure_labels = drop_nulls(
        tables.deficiency_stages.select("deficiency_id", "failure_types")
    )
    labelled_failures = join_stages(
        failures(tables, "id", *BUILDING_TYPE_KEYS).distinct(), failure_labels
    )
    failure_counts = labelled_failures.groupBy(
        *BUILDING_TYPE_KEYS, "failure_types"
    ).agg(F.count("*").alias("failures"))
    building_type_units = inventory.groupBy(*BUILDING_TYPE_KEYS).agg(
        F.sum("units").alias("cell_units")
    )
    failures_with_units = skew_join(
        materialize(failure_counts), building_type_units, BUILDING_TYPE_KEYS
    )

    share = F.col("failures") / F.col("cell_units") * F.col("units")
    by_product = skew_join(inventory, failures_with_units, BUILDING_TYPE_KEYS).groupBy(
        *PRODUCT_KEYS, "failure_types"
    )
    attribution = by_product.agg(F.sum(share).alias("attributed")).join(
        _count_units_per_product(inventory), PRODUCT_KEYS
    )
    return attribution.withColumn(
        "per_100_units", per_hundred("attributed", "unit_count")
    )


def model_failure_rates_fitted(
    spark: SparkSession, source: Source, *, iterations: int = 10
) -> DataFrame:
    """Fit a failure rate for each product by comparing buildings with different product mixes.

    Uses expectation-maximisation: split each failure among its candidate devices in proportion to their
    current rates, then update each product's rate to its attributed failures per unit.
    """
    tables = Tables(spark, source)
    inventory = _count_units_per_building(tables)
    products = _count_units_per_product(inventory)
    failure_counts = (
        failures(tables, "id", *BUILDING_TYPE_KEYS)
        .groupBy(*BUILDING_TYPE_KEYS)
        .agg(F.count_distinct("id").alias("failures"))
    )
    candidates = materialize(
        skew_join(
            skew_join(inventory, failure_counts, BUILDING_TYPE_KEYS),
            products,
            PRODUCT_KEYS,
            skewed_like=inventory,
        )
    )

    # Each window partition has one row per product, regardless of the number of devices in the building.
    weight = F.col("units") * F.col("rate")
    share = (
        F.col("failures")
        * weight
        / F.sum(weight).over(Window.partitionBy(*BUILDING_TYPE_KEYS))
    )
    rates = materialize(products.select(*PRODUCT_KEYS, F.lit(1.0).alias("rate")))
    # Cache the candidates partitioned by the window keys to avoid reshuffling them, provided the rates are broadcast.
    cached_candidates = (
        repartition_by_hash(candidates, *BUILDING_TYPE_KEYS)
        .sortWithinPartitions(*BUILDING_TYPE_KEYS)
        .persist()
    )
    try:
        cached_candidates.count()
        for _ in range(iterations):
            shares = skew_join(
                cached_candidates, rates, PRODUCT_KEYS, "left"
            ).withColumn("share", share)
            rates = materialize(
                shares.groupBy(*PRODUCT_KEYS).agg(
                    (F.sum("share") / F.max("unit_count")).alias("rate")
                )
            )
    finally:
        cached_candidates.unpersist()

    fitted_rates = products.join(rates, PRODUCT_KEYS, "left")
    return fitted_rates.select(
        *products.columns, (F.zeroifnull("rate") * 100).alias("failure_rate")
    )


def _count_units_per_building(tables: Tables) -> DataFrame:
    """Count the distinct devices of each product in each building as ``units``."""
    devices = repartition_for_grouping(
        sightings(tables, "id", "building_id", *PRODUCT_KEYS)
    ).distinct()
    return materialize(
        devices.groupBy("building_id", *PRODUCT_KEYS).agg(F.count("*").alias("units"))
    )


def _count_units_per_product(inventory: DataFrame) -> DataFrame:
    return inventory.groupBy(*PRODUCT_KEYS).agg(F.sum("units").alias("unit_count"))
