"""Data quality checks for device types that have no match in the other source, and so no failure rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.device_types import (
    normalize_type_mode,
    normalize_type_rate,
    singularize_type,
)
from emberline.operators.filters import drop_nulls
from emberline.operators.shaping import union_all
from emberline.operators.similarity import edit_distance_join
from emberline.operators.skew import skew_join
from emberline.plans.facts import BUILDING_TYPE_KEYS, failures, sightings
from emberline.sources.scratch import materialize
from emberline.sources.tables import Source, Tables


def device_type_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return each source's raw device types, their two join keys, and whether each key matches the other source."""
    tables = Tables(spark, source)
    raw_types = union_all(
        tables.read(name).select(
            F.lit(name).alias("source"), F.col(column).alias("raw_type")
        )
        for name, column in (("deficiencies", "device_type"), ("devices", "type"))
    )
    type_counts = (
        drop_nulls(raw_types)
        .groupBy("source", "raw_type")
        .agg(F.count("*").alias("row_count"))
    )
    device_key = F.when(F.col("source") == "devices", singularize_type("raw_type"))
    join_keys = {
        "rate_key": device_key.otherwise(normalize_type_rate("raw_type")),
        "mode_key": device_key.otherwise(normalize_type_mode("raw_type")),
    }
    types = materialize(type_counts.withColumns(join_keys))

    flagged = types
    for key, flag in (("rate_key", "rate_matched"), ("mode_key", "mode_matched")):
        flagged = skew_join(
            flagged,
            types.groupBy(key).agg((F.min("source") != F.max("source")).alias(flag)),
            key,
        )
    return flagged.select(*types.columns, "rate_matched", "mode_matched")


def device_type_suggestions(
    spark: SparkSession, source: Source, *, max_distance: int = 3
) -> DataFrame:
    """Suggest the closest type inspected in the building for each deficiency type that matches no device there.

    Edit distances are computed once across the fleet rather than once per building.
    """
    tables = Tables(spark, source)
    inspected_types = materialize(sightings(tables, *BUILDING_TYPE_KEYS).distinct())
    deficiency_counts = (
        failures(tables, "id", *BUILDING_TYPE_KEYS)
        .groupBy(*BUILDING_TYPE_KEYS)
        .agg(F.count_distinct("id").alias("deficiency_count"))
    )
    unmatched = materialize(
        deficiency_counts.join(inspected_types, BUILDING_TYPE_KEYS, "left_anti")
    )

    fuzzy_matches = edit_distance_join(
        unmatched.select("device_type"),
        inspected_types.select("device_type"),
        max_distance,
    )
    fuzzy_matches = materialize(
        fuzzy_matches.toDF("device_type", "suggested_type", "distance")
    )
    candidates = skew_join(
        unmatched.select(*BUILDING_TYPE_KEYS), fuzzy_matches, "device_type"
    )
    available_types = inspected_types.withColumnRenamed("device_type", "suggested_type")
    valid_candidates = candidates.join(
        available_types, available_types.columns, "left_semi"
    )
    best_matches = valid_candidates.groupBy(*BUILDING_TYPE_KEYS).agg(
        F.min(F.struct("distance", "suggested_type")).alias("closest")
    )
    suggestions = unmatched.join(best_matches, BUILDING_TYPE_KEYS, "left")
    return suggestions.select(
        *unmatched.columns, "closest.suggested_type", "closest.distance"
    )
