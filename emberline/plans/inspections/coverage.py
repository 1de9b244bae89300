"""Device coverage estimates and sampling for reinspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.ordering import running, preceding_sum
from emberline.operators.skew import skew_join, repartition_for_grouping
from emberline.plans.facts import sightings
from emberline.sources.files import Location
from emberline.sources.report_folder import ReportFolder
from emberline.sources.scratch import materialize
from emberline.sources.tables import Source, Tables

# 2^14 HyperLogLog buckets: at most 16 KB per sketch, and a standard error below 1%.
SKETCH_BITS = 14


def approx_distinct_devices(
    spark: SparkSession, source: Source, *, report_dir: Location | None = None
) -> DataFrame:
    """Estimate the distinct devices inspected per customer and year, per customer, per year, and overall.

    One HyperLogLog sketch per customer and year is saved as ``device_sketches``. The rollups, which have
    null for each aggregated key, are computed by merging those sketches without rescanning the devices.
    """
    inspected_devices = sightings(Tables(spark, source), "id", "tenant_id", "end_date")
    by_year = inspected_devices.groupBy("tenant_id", F.year("end_date").alias("year"))
    sketches = by_year.agg(F.hll_sketch_agg("id", SKETCH_BITS).alias("sketch"))
    return estimate_distinct_devices(
        ReportFolder(spark, report_dir).save("device_sketches", sketches)
    )


def estimate_distinct_devices(sketches: DataFrame) -> DataFrame:
    """Estimate distinct device counts from saved ``device_sketches``, which may be a union of several runs."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.cube("tenant_id", "year").agg(estimate.alias("device_estimate"))


def reinspection_sample(
    spark: SparkSession, source: Source, *, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a stratified audit sample of ``1 / one_in`` of each building's devices, rounded up.

    Devices are ranked by a seeded hash, so the sample is deterministic across runs and retries.
    """
    devices = sightings(Tables(spark, source), "building_id", "id").withColumnRenamed(
        "id", "device_id"
    )
    population = materialize(repartition_for_grouping(devices).distinct())
    population_sizes = population.groupBy("building_id").agg(
        F.count("*").alias("population_size")
    )
    hashed = population.withColumn(
        "lot", F.xxhash64(F.lit(seed), "building_id", "device_id")
    )
    ranked = running(
        hashed, ["building_id"], ["lot", "device_id"], ahead=preceding_sum(F.lit(1))
    )
    sampled = skew_join(ranked, population_sizes, "building_id").where(
        F.col("ahead") * one_in < F.col("population_size")
    )
    return sampled.select("building_id", "device_id", "population_size")
