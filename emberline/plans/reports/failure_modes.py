"""Failure-mode report: device failure modes and the candidate models for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.device_types import normalize_type_mode, singularize_type
from emberline.operators.filters import drop_nulls
from emberline.operators.joins import join_modes_to_models, join_stages
from emberline.operators.phrases import noun_phrases
from emberline.operators.skew import skew_join
from emberline.operators.summaries import group_count_with_total
from emberline.period import DEFAULT_PERIOD, Period
from emberline.plans.reports import failure_rates
from emberline.plans.reports.scope import (
    GROUP,
    deduplicate_per_slice,
    listed_deficiencies,
    listed_devices,
)
from emberline.sources.files import Location
from emberline.sources.report_folder import ReportFolder
from emberline.sources.scratch import materialize, scratch_scope
from emberline.sources.tables import Source, Tables

INPUTS = (*failure_rates.INPUTS, "deficiency_stages", "lexicon")

FAILURE_MODE_KEYS = [*GROUP, "device_description", "failure_types", "note"]
PRODUCT_KEYS = ["manufacturer", "model"]


def failure_mode(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    report_dir: Location | None = None,
) -> DataFrame:
    """Save and return the ``failure_mode`` report: failure modes with candidate models and note key phrases.

    Deficiencies do not reference a device, so every model of the same type in the building is listed.
    The device description is a grouping key but is not in the output, so rows can look like duplicates.
    """
    tables = Tables(spark, source)
    tables.require(*INPUTS)
    with scratch_scope(spark):
        return ReportFolder(spark, report_dir).save(
            "failure_mode", build_failure_mode_report(tables, period)
        )


def failure_mode_counts(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count deficiencies per failure mode, with a grand total row."""
    return count_failure_modes(Tables(spark, source), period)


def inspected_model_counts(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count inspected devices per candidate model, with a grand total row."""
    non_null_devices = drop_nulls(
        listed_devices(Tables(spark, source), period), *GROUP, *PRODUCT_KEYS
    )
    devices = deduplicate_per_slice(non_null_devices, "id", *GROUP, *PRODUCT_KEYS)
    normalized_df = devices.withColumn("device_type", singularize_type("device_type"))
    return group_count_with_total(
        normalized_df, [*GROUP, *PRODUCT_KEYS], "id", "device_count"
    )


def count_failure_modes(tables: Tables, period: Period) -> DataFrame:
    """Count deficiencies per failure mode. Both sides are deduplicated before the join to limit fan-out."""
    non_null_deficiencies = drop_nulls(
        listed_deficiencies(tables, period), *GROUP, "device_description"
    )
    deficiencies = deduplicate_per_slice(
        non_null_deficiencies, "id", *GROUP, "device_description"
    )
    joined_df = join_stages(deficiencies, drop_nulls(tables.deficiency_stages))
    normalized_df = joined_df.withColumn(
        "device_type", normalize_type_mode("device_type")
    )
    return group_count_with_total(
        normalized_df, FAILURE_MODE_KEYS, "id", "failure_count"
    )


def get_candidate_models(tables: Tables, period: Period) -> DataFrame:
    """Return the distinct inspected models per customer, building and device type."""
    products = drop_nulls(listed_devices(tables, period).select(*GROUP, *PRODUCT_KEYS))
    return products.withColumn(
        "device_type", singularize_type("device_type")
    ).distinct()


def build_failure_mode_report(tables: Tables, period: Period) -> DataFrame:
    """Build the sorted report. Phrases are extracted once per distinct note, before the model join fans out."""
    modes = materialize(count_failure_modes(tables, period).drop("failure_count"))
    comments = noun_phrases(modes.select("note").distinct(), "note", tables.lexicon)
    modes_with_comments = skew_join(
        modes, materialize(comments.withColumnRenamed("phrases", "comment")), "note"
    )

    # Include is_total in the join key so the total row cannot match a customer with the same name.
    models = materialize(
        get_candidate_models(tables, period).withColumn("is_total", F.lit(False))
    )
    joined_df = join_modes_to_models(
        modes_with_comments,
        models,
        ["is_total", *GROUP],
        ["is_total", *FAILURE_MODE_KEYS],
    )
    product_columns = [
        F.when(F.col("is_total"), "").otherwise(F.col(column)).alias(column)
        for column in PRODUCT_KEYS
    ]
    return joined_df.select(
        "row_id", *GROUP, "failure_types", *product_columns, "note", "comment"
    ).sortWithinPartitions("row_id")
