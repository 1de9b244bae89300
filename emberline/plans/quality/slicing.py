"""Measure the double counting in the reports caused by counting ids once per date slice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.dates import slice_id
from emberline.functions.rates import per_hundred
from emberline.operators.skew import repartition_for_grouping
from emberline.period import (
    DEFAULT_PERIOD,
    DEFICIENCY_SLICE_MONTHS,
    DEVICE_SLICE_MONTHS,
    Period,
)
from emberline.plans.facts import failures, sightings
from emberline.sources.tables import Source, Tables


def slice_double_counts(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare each customer's counts and failure rate with ids deduplicated per slice versus over the whole period.

    The reports deduplicate per slice, so an id that appears in several slices is counted several times.
    """
    tables = Tables(spark, source)
    deficiencies = failures(tables, "tenant_id", "id", "last_updated_at", period=period)
    devices = sightings(tables, "tenant_id", "id", "end_date", period=period)
    failure_counts = _count_sliced_and_distinct(
        deficiencies, "last_updated_at", period, DEFICIENCY_SLICE_MONTHS, "failures"
    )
    device_counts = _count_sliced_and_distinct(
        devices, "end_date", period, DEVICE_SLICE_MONTHS, "devices"
    )
    counts = failure_counts.join(device_counts, "tenant_id", "full").fillna(0)
    rates = {
        f"{method}_rate": per_hundred(f"{method}_failures", f"{method}_devices")
        for method in ("sliced", "distinct")
    }
    return counts.withColumns(rates)


def _count_sliced_and_distinct(
    df: DataFrame, date_column: str, period: Period, months: int, suffix: str
) -> DataFrame:
    """Compute both counts per customer with a single shuffle of the ids, using one presence flag per slice."""
    sliced = df.withColumn("slice_id", slice_id(date_column, period, months))
    slice_count = sum(
        F.bool_or(F.col("slice_id") == date_slice.slice_id).cast("int")
        for date_slice in period.slices(months)
    )
    slices_per_id = (
        repartition_for_grouping(sliced, "tenant_id", "id")
        .groupBy("tenant_id", "id")
        .agg(slice_count.alias("slices"))
    )
    return slices_per_id.groupBy("tenant_id").agg(
        F.sum("slices").alias(f"sliced_{suffix}"),
        F.count("*").alias(f"distinct_{suffix}"),
    )
