"""Derived report columns alongside their raw source values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from emberline.functions.dates import parse_creation_year, parse_timestamp
from emberline.functions.device_types import (
    normalize_type_mode,
    normalize_type_rate,
    singularize_type,
)
from emberline.functions.rates import percent_label, rate_percent
from emberline.operators.phrases import noun_phrases
from emberline.operators.shaping import fill_nulls_with_blank, select_and_rename
from emberline.operators.skew import skew_join
from emberline.period import DEFAULT_PERIOD, Period
from emberline.plans.facts import distinct_notes
from emberline.plans.reports.inventory import (
    DEFAULT_MODELS,
    DEVICE_FIELDS,
    build_device_list,
    get_model_column_names,
    model_pivot,
)
from emberline.plans.steps.linking import failure_and_device_counts
from emberline.sources.tables import Source, Tables


def rate_type_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return each deficiency row's raw device type and its normalized key in the failure-rate report."""
    deficiencies = Tables(spark, source).deficiencies
    return deficiencies.select(
        "id", "device_type", normalize_type_rate("device_type").alias("type_key")
    )


def mode_type_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return each deficiency row's raw device type and its normalized key in the failure-mode report."""
    deficiencies = Tables(spark, source).deficiencies
    return deficiencies.select(
        "id", "device_type", normalize_type_mode("device_type").alias("type_key")
    )


def singular_type_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return each device row's plural type and the singular key used by both failure reports."""
    return Tables(spark, source).devices.select(
        "id", "type", singularize_type("type").alias("type_key")
    )


def numeric_failure_rates(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the rounded failure rates as numbers, for sorting and charts."""
    counts = failure_and_device_counts(spark, source, period=period)
    return counts.withColumn("percent", rate_percent("failure_count", "device_count"))


def labelled_failure_rates(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each failure rate as both a number and a formatted label."""
    rates = numeric_failure_rates(spark, source, period=period)
    return rates.withColumn("label", percent_label(rates["percent"]))


def creation_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return each registered device's raw ``created`` string and its parsed timestamp."""
    return Tables(spark, source).v_devices.select(
        "_id", "created", parse_timestamp("created").alias("created_at")
    )


def creation_years(spark: SparkSession, source: Source) -> DataFrame:
    """Return each registered device's raw ``created`` string and the parsed year used by the inventory."""
    return Tables(spark, source).v_devices.select(
        "_id", "created", parse_creation_year("created").alias("year")
    )


def devices_under_report_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each registered device's attributes, renamed to the inventory column names."""
    return select_and_rename(
        Tables(spark, source).v_devices.withColumn(
            "year", parse_creation_year("created")
        ),
        DEVICE_FIELDS,
    )


def stage_comments(spark: SparkSession, source: Source) -> DataFrame:
    """Return each stage with a ``comment`` column of its note's noun phrases, or null if there are none."""
    tables = Tables(spark, source)
    comments = noun_phrases(
        distinct_notes(tables), "note", tables.lexicon
    ).withColumnRenamed("phrases", "comment")
    return skew_join(
        tables.deficiency_stages, comments.drop("stage_count"), "note", "left"
    )


def pivot_with_blanks(
    spark: SparkSession, source: Source, *, models: Sequence[str] = DEFAULT_MODELS
) -> DataFrame:
    """Return the inventory pivot with a string column for every model and nulls shown as blanks."""
    columns = get_model_column_names(models)
    return fill_nulls_with_blank(
        model_pivot(build_device_list(Tables(spark, source), models), columns),
        columns.values(),
    )
