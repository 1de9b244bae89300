"""Deficiency patterns: Pareto analysis, recurrences, time between failures and spike detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.dates import calendar_date, week_start
from emberline.operators.filters import drop_nulls
from emberline.operators.joins import join_stages
from emberline.operators.ordering import last_preceding_value, running, preceding_sum
from emberline.plans.facts import BUILDING_TYPE_KEYS, failures, raised
from emberline.sources.tables import Source, Tables


def failure_type_pareto(
    spark: SparkSession, source: Source, *, vital_percent: int = 80
) -> DataFrame:
    """Rank the failure types of each device type and flag those within the Pareto cutoff (80% by default).

    A failure type ``is_vital`` if those ranked above it account for less than ``vital_percent`` of the total.
    """
    tables = Tables(spark, source)
    failure_labels = drop_nulls(
        tables.deficiency_stages.select("deficiency_id", "failure_types")
    )
    labelled_failures = join_stages(
        failures(tables, "id", "device_type").distinct(), failure_labels
    )
    counts = labelled_failures.groupBy("device_type", "failure_types").agg(
        F.count("*").alias("deficiency_count")
    )

    count = F.col("deficiency_count")
    # Each window partition has one row per failure type, regardless of the number of deficiencies.
    rank_window = Window.partitionBy("device_type").orderBy(
        count.desc(), "failure_types"
    )
    total = F.sum(count).over(Window.partitionBy("device_type"))
    cumulative = F.sum(count).over(rank_window)
    return counts.withColumns(
        {
            "rank": F.row_number().over(rank_window),
            "share": count / total,
            "cumulative_share": cumulative / total,
            "is_vital": (cumulative - count) * 100 < total * vital_percent,
        }
    )


def repeat_deficiencies(spark: SparkSession, source: Source) -> DataFrame:
    """Find deficiencies that recur on the same device, which suggests a faulty unit or a failed repair.

    A device is identified by its building, type and exact description. Returns one row for each deficiency
    after the device's first, with the previous deficiency's id and the days between the two.
    """
    device_keys = [*BUILDING_TYPE_KEYS, "device_description"]
    with_previous = running(
        raised(Tables(spark, source), *device_keys).where(
            F.col("device_description") != ""
        ),
        device_keys,
        ["raised_at", "id"],
        earlier=preceding_sum(F.lit(1)),
        previous=last_preceding_value(F.struct("id", "raised_at")),
    )
    return with_previous.where(F.col("earlier") > 0).select(
        *device_keys,
        "id",
        "raised_at",
        (F.col("earlier") + 1).cast("int").alias("occurrence"),
        F.col("previous.id").alias("previous_id"),
        F.datediff(
            calendar_date("raised_at"), calendar_date("previous.raised_at")
        ).alias("days_since"),
    )


def time_between_failures(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each type's mean, median and 90th percentile of days between failures in the same building.

    Both windows run over distinct day values, so partition size is bounded by the date range rather than by
    the size of a building or type.
    """
    failure_days = (
        raised(Tables(spark, source), *BUILDING_TYPE_KEYS)
        .select(*BUILDING_TYPE_KEYS, calendar_date("raised_at").alias("day"))
        .distinct()
    )
    day_window = Window.partitionBy(*BUILDING_TYPE_KEYS).orderBy("day")
    gaps = failure_days.select(
        "device_type",
        F.datediff("day", F.lag("day").over(day_window)).alias("gap"),
        (F.row_number().over(day_window) == 2).alias("first_of_building"),
    )
    by_gap = drop_nulls(gaps).groupBy("device_type", "gap")
    histogram = by_gap.agg(
        F.count("*").alias("gaps"), F.count_if("first_of_building").alias("buildings")
    )

    type_window = Window.partitionBy("device_type")
    cumulative = F.sum("gaps").over(type_window.orderBy("gap"))
    total = F.sum("gaps").over(type_window)
    cumulative_histogram = histogram.withColumns({"up_to": cumulative, "total": total})
    percentiles = [
        F.min(
            F.when(F.col("up_to") * 100 >= F.col("total") * percent, F.col("gap"))
        ).alias(name)
        for name, percent in (("median_days", 50), ("p90_days", 90))
    ]
    return cumulative_histogram.groupBy("device_type").agg(
        F.sum("buildings").alias("building_count"),
        F.sum("gaps").alias("gap_count"),
        (F.sum(F.col("gap") * F.col("gaps")) / F.sum("gaps")).alias("mean_days"),
        *percentiles,
    )


def deficiency_spikes(
    spark: SparkSession,
    source: Source,
    *,
    baseline_weeks: int = 12,
    factor: int = 2,
    min_count: int = 3,
) -> DataFrame:
    """Find weeks in which a device type's deficiency count exceeds ``factor`` times its trailing weekly average.

    The first ``baseline_weeks`` weeks of the history are excluded because their baseline is incomplete.
    """
    deficiencies = raised(Tables(spark, source), "device_type")
    by_week = deficiencies.groupBy(
        "device_type", week_start("raised_at").alias("week_start")
    )
    weekly_counts = by_week.agg(F.count("*").alias("deficiency_count"))
    baseline_days = 7 * baseline_weeks
    baseline_window = (
        Window.partitionBy("device_type")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-baseline_days, -1)
    )
    first_eligible_week = weekly_counts.agg(
        F.date_add(F.min("week_start"), baseline_days)
    ).scalar()

    count = F.col("deficiency_count")
    with_baseline = weekly_counts.withColumn(
        "earlier", F.zeroifnull(F.sum(count).over(baseline_window))
    )
    is_spike = (count >= min_count) & (
        count * baseline_weeks > F.col("earlier") * factor
    )
    spikes = with_baseline.where(
        is_spike & (F.col("week_start") >= first_eligible_week)
    )
    return spikes.select(
        *weekly_counts.columns, (F.col("earlier") / baseline_weeks).alias("baseline")
    )
