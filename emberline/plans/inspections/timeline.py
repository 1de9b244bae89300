"""Timeline analysis of each building's inspections and deficiencies.

The as-of and range joins here are implemented as running scans over the union of both event types. Joining
on the building would produce a Cartesian product of a large site's inspections and deficiencies.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.dates import calendar_date, start_of_day
from emberline.functions.rates import per_hundred
from emberline.operators.filters import drop_nulls
from emberline.operators.joins import join_inspections
from emberline.operators.ordering import (
    last_preceding_value,
    lead_value,
    running,
    preceding_sum,
)
from emberline.operators.shaping import select_and_rename, union_all
from emberline.operators.skew import repartition_for_grouping
from emberline.period import DEFAULT_PERIOD, Period
from emberline.plans.facts import raised
from emberline.sources.scratch import materialize
from emberline.sources.tables import Source, Tables


def deficiency_last_inspection(spark: SparkSession, source: Source) -> DataFrame:
    """As-of join each deficiency to the latest inspection of its building at or before it was raised.

    The source has no foreign key for this. The inspection columns are null if there is no such inspection.
    """
    tables = Tables(spark, source)
    inspections = _get_valid_inspections(tables).withColumnsRenamed(
        {"inspection_id": "id", "end_date": "at"}
    )
    deficiencies = raised(tables, "building_id").withColumnRenamed("raised_at", "at")
    events = union_all(
        [inspections, deficiencies.withColumn("is_deficiency", F.lit(True))]
    ).fillna(False)

    inspection = F.when(~F.col("is_deficiency"), F.struct("id", "at"))
    linked = running(
        events,
        ["building_id"],
        ["at", "is_deficiency", "id"],
        inspection=last_preceding_value(inspection),
    )
    return linked.where("is_deficiency").select(
        F.col("id").alias("deficiency_id"),
        "building_id",
        F.col("at").alias("raised_at"),
        F.col("inspection.id").alias("inspection_id"),
        F.col("inspection.at").alias("end_date"),
        F.datediff(calendar_date("at"), calendar_date("inspection.at")).alias(
            "days_since"
        ),
    )


def inspection_yield(
    spark: SparkSession, source: Source, *, within: timedelta = timedelta(days=30)
) -> DataFrame:
    """Count each inspection's devices and the deficiencies raised in its building in the ``within`` window after it.

    The deficiency count is the building's cumulative count at the window's end minus that at its start.
    """
    tables = Tables(spark, source)
    inspections = _get_valid_inspections(tables)
    window_bounds = F.array(
        F.struct(F.col("end_date").alias("at"), F.lit(-1).alias("sign")),
        F.struct(
            (F.col("end_date") + F.lit(within)).alias("at"), F.lit(1).alias("sign")
        ),
    )
    boundary_events = inspections.select(
        "*", F.inline(window_bounds), F.lit(0).alias("raised")
    )
    by_timestamp = raised(tables, "building_id").groupBy(
        "building_id", F.col("raised_at").alias("at")
    )
    events = union_all(
        [boundary_events, by_timestamp.agg(F.count("*").alias("raised"))]
    )
    # A boundary event sorts before deficiencies with the same timestamp, which makes the window half-open.
    cumulative = running(
        events,
        ["building_id"],
        ["at", "raised", "inspection_id"],
        so_far=preceding_sum(F.col("raised")),
    )

    by_inspection = drop_nulls(cumulative, "inspection_id").groupBy(
        *inspections.columns
    )
    deficiency_counts = by_inspection.agg(
        F.sum(F.col("sign") * F.col("so_far")).alias("deficiency_count")
    )
    devices = repartition_for_grouping(tables.devices.select("inspection_id", "id"))
    device_counts = devices.groupBy("inspection_id").agg(
        F.count_distinct("id").alias("device_count")
    )
    counts = deficiency_counts.join(device_counts, "inspection_id", "left").fillna(
        0, ["device_count"]
    )
    rate = per_hundred("deficiency_count", "device_count").alias("per_100_devices")
    return counts.select(*inspections.columns, "device_count", "deficiency_count", rate)


def inspection_gaps(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    max_days: int = 395,
) -> DataFrame:
    """Find inspection gaps longer than ``max_days`` (by default a year and 30 days), and buildings never inspected.

    A gap that extends to the run date is flagged ``is_open``, meaning the building is currently overdue.
    """
    tables = Tables(spark, source)
    past_inspections = _get_valid_inspections(tables).where(
        F.col("end_date") < start_of_day(period.run_date)
    )
    # Deduplicate to one row per day to bound the window partition size, however often a building is inspected.
    inspection_dates = past_inspections.select(
        "building_id", calendar_date("end_date").alias("gap_start")
    ).distinct()
    building_window = Window.partitionBy("building_id").orderBy("gap_start")
    intervals = inspection_dates.withColumn(
        "next_visit", F.lead("gap_start").over(building_window)
    )

    buildings = select_and_rename(
        tables.buildings, {"id": "building_id", "name": "building_name"}
    )
    gap_end = F.coalesce("next_visit", F.lit(period.run_date))
    gaps = buildings.join(intervals, "building_id", "left").select(
        *buildings.columns,
        "gap_start",
        gap_end.alias("gap_end"),
        F.datediff(gap_end, "gap_start").alias("gap_days"),
        F.col("next_visit").isNull().alias("is_open"),
    )
    return gaps.where(F.col("gap_start").isNull() | (F.col("gap_days") > max_days))


def inspection_device_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Count the devices kept, added and missing in each inspection compared with the building's previous one.

    A building's first inspection has no baseline, so it is excluded from the output.
    """
    tables = Tables(spark, source)
    inspection_id = F.col("inspection_id")
    adjacent_ids = {
        "previous_inspection_id": last_preceding_value(inspection_id),
        "next_inspection_id": lead_value(inspection_id),
    }
    sequenced = running(
        _get_valid_inspections(tables),
        ["building_id"],
        ["end_date", "inspection_id"],
        **adjacent_ids,
    )
    inspections = materialize(sequenced.drop("end_date"))

    # Each device row is used in two comparisons: as current for its own inspection, and as baseline for the next.
    current_inspection_id = F.when(
        F.col("previous_inspection_id").isNotNull(), inspection_id
    )
    comparisons = F.array(
        F.struct(
            current_inspection_id.alias("inspection_id"),
            F.lit(True).alias("is_current"),
        ),
        F.struct(
            F.col("next_inspection_id").alias("inspection_id"),
            F.lit(False).alias("is_current"),
        ),
    )
    exploded = drop_nulls(
        join_inspections(tables.devices, inspections).select(
            "id", F.inline(comparisons)
        )
    )
    exploded = repartition_for_grouping(
        exploded, "inspection_id", "id", row_count=2 * tables.devices.count()
    )
    device_presence = exploded.groupBy("inspection_id", "id").agg(
        F.bool_or("is_current").alias("now"),
        F.bool_or(~F.col("is_current")).alias("before"),
    )
    changes = device_presence.groupBy("inspection_id").agg(
        F.count_if(F.col("now") & F.col("before")).alias("kept_count"),
        F.count_if(~F.col("before")).alias("added_count"),
        F.count_if(~F.col("now")).alias("missing_count"),
    )
    pairs = drop_nulls(
        inspections.select("inspection_id", "building_id", "previous_inspection_id")
    )
    return pairs.join(changes, "inspection_id", "left").fillna(0)


def _get_valid_inspections(tables: Tables) -> DataFrame:
    """Return the inspections with a non-null id, building and end date."""
    return drop_nulls(
        tables.inspections.select(
            F.col("id").alias("inspection_id"), "building_id", "end_date"
        )
    )
