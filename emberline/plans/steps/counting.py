"""Deduplication, aggregation and sorting steps of the reports, exposed as individual jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from emberline.functions.dates import parse_creation_year
from emberline.operators.filters import model_filter
from emberline.operators.ordering import with_row_number, sort_report
from emberline.operators.summaries import (
    group_count_with_total,
    group_count,
    pivot_count,
)
from emberline.period import DEFAULT_PERIOD, Period
from emberline.plans.reports.failure_modes import FAILURE_MODE_KEYS, count_failure_modes
from emberline.plans.reports.failure_rates import deficiency_extract, device_extract
from emberline.plans.reports.inventory import (
    DEFAULT_MODELS,
    build_device_list,
    get_model_column_names,
)
from emberline.plans.reports.scope import GROUP, deduplicate_per_slice, listed_devices
from emberline.sources.tables import Source, Tables


def devices_once_per_slice(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return in-scope devices deduplicated per slice, before type normalization."""
    return deduplicate_per_slice(
        listed_devices(Tables(spark, source), period), *GROUP, "id"
    )


def failing_device_types(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the distinct normalized device types of in-scope deficiencies."""
    return (
        deficiency_extract(Tables(spark, source), period)
        .select("device_type")
        .distinct()
    )


def deficiencies_per_group(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count deficiencies per group (the failure-rate numerators)."""
    return group_count(
        deficiency_extract(Tables(spark, source), period), GROUP, "id", "failure_count"
    )


def devices_per_group(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count devices per group (the failure-rate denominators) with a total, including groups with no deficiency."""
    return group_count_with_total(
        device_extract(Tables(spark, source), period), GROUP, "id", "device_count"
    )


def models_by_type_and_year(
    spark: SparkSession, source: Source, *, models: Sequence[str] = DEFAULT_MODELS
) -> DataFrame:
    """Count all registered devices per model by type and year, including those with no resolved building."""
    devices = model_filter(Tables(spark, source).v_devices, models).withColumn(
        "year", parse_creation_year("created")
    )
    return pivot_count(
        devices,
        ["type", "year"],
        "model",
        "instance_id",
        get_model_column_names(models),
    )


def numbered_failure_modes(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the failure modes with a zero-based row number in report order."""
    return with_row_number(
        count_failure_modes(Tables(spark, source), period),
        ["is_total", *FAILURE_MODE_KEYS],
        "position",
    )


def ordered_mode_counts(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the failure-mode counts in report order, with the total row last."""
    return sort_report(
        count_failure_modes(Tables(spark, source), period), FAILURE_MODE_KEYS
    )


def ordered_deficiency_extract(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the deficiency extract in the sort order used when saving it."""
    return deficiency_extract(Tables(spark, source), period)


def ordered_inventory(
    spark: SparkSession, source: Source, *, models: Sequence[str] = DEFAULT_MODELS
) -> DataFrame:
    """Return the inventory device list in the sort order used when saving it."""
    return build_device_list(Tables(spark, source), models)
