"""Failure-rate report (deficiencies per 100 inspected devices) and its two underlying extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.functions.device_types import normalize_type_rate, singularize_type
from emberline.functions.rates import percent_label, rate_percent
from emberline.operators.joins import join_counts
from emberline.operators.ordering import sort_extract, sort_report
from emberline.operators.summaries import group_count_with_total
from emberline.period import DEFAULT_PERIOD, Period
from emberline.plans.reports.scope import (
    GROUP,
    NAME_COLUMNS,
    deduplicate_per_slice,
    listed_deficiencies,
    listed_devices,
)
from emberline.sources.files import Location
from emberline.sources.report_folder import ReportFolder
from emberline.sources.scratch import scratch_scope
from emberline.sources.tables import Source, Tables

DEFICIENCY_INPUTS = ("customer_filter", "customers", "buildings", "deficiencies")
DEVICE_INPUTS = ("customer_filter", "customers", "buildings", "inspections", "devices")
INPUTS = (*DEFICIENCY_INPUTS, "inspections", "devices")


def failure_rate(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    report_dir: Location | None = None,
) -> DataFrame:
    """Compute deficiencies per 100 inspected devices by allowlisted customer, building and device type.

    Saves ``deficiency_raw``, ``device_raw`` and ``failure_rate``, all or none. The report is aggregated from
    the saved extracts, so the sources are read once and the three outputs are consistent.
    """
    tables = Tables(spark, source)
    tables.require(*INPUTS)
    return save_failure_rate_report(ReportFolder(spark, report_dir), tables, period)


def deficiency_raw(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    report_dir: Location | None = None,
) -> DataFrame:
    """Save and return the allowlisted customers' deficiencies, with names and normalized device types."""
    tables = Tables(spark, source)
    tables.require(*DEFICIENCY_INPUTS)
    return ReportFolder(spark, report_dir).save(
        "deficiency_raw", deficiency_extract(tables, period)
    )


def device_raw(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    report_dir: Location | None = None,
) -> DataFrame:
    """Save and return the allowlisted customers' inspected devices, with names and normalized device types."""
    tables = Tables(spark, source)
    tables.require(*DEVICE_INPUTS)
    with scratch_scope(spark):
        return ReportFolder(spark, report_dir).save(
            "device_raw", device_extract(tables, period)
        )


def save_failure_rate_report(
    folder: ReportFolder, tables: Tables, period: Period
) -> DataFrame:
    """Publish both extracts and the report together, and return the report."""
    with scratch_scope(folder.spark), folder.together() as save:
        deficiencies = save("deficiency_raw", deficiency_extract(tables, period))
        devices = save("device_raw", device_extract(tables, period))
        return save("failure_rate", build_failure_rate_report(deficiencies, devices))


def deficiency_extract(tables: Tables, period: Period) -> DataFrame:
    """Return the distinct deficiency states per slice. Duplicates created by type normalization are kept."""
    states = deduplicate_per_slice(
        listed_deficiencies(tables, period),
        *NAME_COLUMNS,
        "id",
        "device_type",
        "summary_status",
    )
    return sort_extract(
        states.withColumn("device_type", normalize_type_rate("device_type"))
    )


def device_extract(tables: Tables, period: Period) -> DataFrame:
    """Return the distinct inspected devices per slice. Duplicates created by type normalization are kept."""
    devices = deduplicate_per_slice(
        listed_devices(tables, period), *NAME_COLUMNS, "id", "device_type"
    )
    return sort_extract(
        devices.withColumn("device_type", singularize_type("device_type"))
    )


def paired_counts(deficiencies: DataFrame, devices: DataFrame) -> DataFrame:
    """Join the failure and device counts for each group with a deficiency, with a grand total row.

    The device total includes groups without deficiencies, so it can exceed the sum of the returned rows.
    """
    failure_counts = group_count_with_total(deficiencies, GROUP, "id", "failure_count")
    return join_counts(
        failure_counts,
        group_count_with_total(devices, GROUP, "id", "device_count"),
        GROUP,
    )


def build_failure_rate_report(deficiencies: DataFrame, devices: DataFrame) -> DataFrame:
    """Build the report from the two extracts. A rate may exceed 100%, as a device can fail more than once."""
    rate = percent_label(rate_percent("failure_count", "device_count")).alias(
        "failure_rate"
    )
    report = paired_counts(deficiencies, devices).select(
        *GROUP, "failure_count", "device_count", rate, "is_total"
    )
    return sort_report(report, GROUP)
