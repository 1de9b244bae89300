"""Failure rate analyses that supplement the standard report. These group by id, not name, and count distinct ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.dates import month_start, period_months
from emberline.functions.rates import per_hundred, sortable_ratio
from emberline.operators.joins import join_names
from emberline.operators.shaping import union_all
from emberline.operators.skew import hashed, skew_join, repartition_for_grouping
from emberline.operators.summaries import (
    count_distinct_per_side,
    union_sides,
    top_n_per_group,
)
from emberline.period import DEFAULT_PERIOD, Period, add_months
from emberline.plans.facts import BUILDING_TYPE_KEYS, SITE_KEYS, failures, sightings
from emberline.sources.scratch import materialize
from emberline.sources.tables import Source, Tables

ROLLUP_LEVELS = {
    "detail": ["tenant_id", "building_id", "device_type"],
    "building": ["tenant_id", "building_id"],
    "customer": ["tenant_id"],
    "type": ["device_type"],
    "total": [],
}

TRAILING_MONTHS = 12


def failure_rate_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Compute failure rates by building and type, with building, customer and type subtotals and a grand total.

    Groups without failures are included. Counts are distinct within each group, so they are not additive across levels.
    """
    tables = Tables(spark, source)
    keys = ROLLUP_LEVELS["detail"]
    sides = {
        "failure_count": failures(tables, *keys, "id"),
        "device_count": sightings(tables, *keys, "id"),
    }
    ids = materialize(
        repartition_for_grouping(union_sides(sides, [*keys, "id"])).distinct()
    )
    # Most ids belong to one group, so their counts are additive. Only the rest need a distinct count at each level.
    id_count = ids.count()
    by_id = repartition_for_grouping(ids, "side", "id", row_count=id_count).groupBy(
        "side", "id"
    )
    multi_group_ids = by_id.count().where(F.col("count") > 1)
    flagged_ids = skew_join(
        ids, hashed(materialize(multi_group_ids)), ["side", "id"], "left"
    )
    partial_counts = flagged_ids.groupBy(
        "side", *keys, F.when(F.col("count") > 1, F.col("id")).alias("shared_id")
    )
    partial_counts = repartition_for_grouping(
        partial_counts.agg(F.count_if(F.col("count").isNull()).alias("single_ids")),
        row_count=id_count,
    )

    by_level = partial_counts.groupingSets(
        [["side", *level] for level in ROLLUP_LEVELS.values()], "side", *keys
    )
    side_counts = by_level.agg(
        (F.sum("single_ids") + F.count_distinct("shared_id")).alias("ids")
    )
    counts = (
        side_counts.groupBy(*keys)
        .pivot("side", [0, 1])
        .sum("ids")
        .toDF(*keys, *sides)
        .fillna(0, list(sides))
    )
    level = (
        F.when(
            F.col("building_id").isNotNull() & F.col("device_type").isNotNull(),
            "detail",
        )
        .when(F.col("building_id").isNotNull(), "building")
        .when(F.col("tenant_id").isNotNull(), "customer")
        .when(F.col("device_type").isNotNull(), "type")
        .otherwise("total")
    )
    return _with_failure_rate(counts.select(level.alias("level"), "*"))


def failure_rate_trend(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each customer's trailing twelve-month failure rate by month, with the rate a year earlier.

    Every customer has a row for every month that overlaps the period. A month's counts are the distinct ids
    in that full month and the previous eleven, which may fall before the period.
    """
    tables = Tables(spark, source)
    first_month = period.start.replace(day=1)
    last_month = Period(first_month, period.run_date).slices(1)[-1].start
    extended_period = Period(
        add_months(first_month, 1 - TRAILING_MONTHS), add_months(last_month, 1)
    )

    month_spine = tables.customers.select(
        F.col("id").alias("tenant_id"),
        F.explode(period_months(extended_period)).alias("month"),
    )
    deficiencies = failures(
        tables, "tenant_id", "id", "last_updated_at", period=extended_period
    )
    devices = sightings(tables, "tenant_id", "id", "end_date", period=extended_period)
    deltas = union_all(
        [
            _trailing_count_deltas(deficiencies, "last_updated_at", "failure_count"),
            _trailing_count_deltas(devices, "end_date", "device_count"),
        ]
    )
    count_columns = ["failure_count", "device_count"]
    monthly_deltas = deltas.groupBy("tenant_id", "month").agg(
        *(F.sum(column).alias(column) for column in count_columns)
    )

    month_window = Window.partitionBy("tenant_id").orderBy("month")
    trailing_counts = month_spine.join(
        monthly_deltas, ["tenant_id", "month"], "left"
    ).fillna(0, count_columns)
    trailing_counts = trailing_counts.withColumns(
        {column: F.sum(column).over(month_window) for column in count_columns}
    )
    rates = _with_failure_rate(trailing_counts.where(F.col("month") >= first_month))
    return rates.withColumn(
        "rate_year_before", F.lag("failure_rate", 12).over(month_window)
    )


def worst_buildings(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    top: int = 10,
    min_devices: int = 20,
) -> DataFrame:
    """Return each customer's ``top`` buildings by failure rate, among those with at least ``min_devices`` devices.

    Ties are broken by highest deficiency count, then by lowest building id.
    """
    tables = Tables(spark, source)
    sides = {
        "failure_count": failures(tables, *SITE_KEYS, "id", period=period),
        "device_count": sightings(tables, *SITE_KEYS, "id", period=period),
    }
    is_eligible = (F.col("failure_count") > 0) & (F.col("device_count") >= min_devices)
    counts = materialize(count_distinct_per_side(sides, SITE_KEYS).where(is_eligible))
    sort_order = [
        sortable_ratio("failure_count", "device_count").desc(),
        F.desc("failure_count"),
        F.asc("building_id"),
    ]
    ranked = top_n_per_group(
        join_names(counts, tables.customers, tables.buildings),
        ["tenant_id"],
        sort_order,
        top,
    )
    return _with_failure_rate(
        ranked.select(
            "tenant_id", "rank", "building_id", "customer_name", "building_name", *sides
        )
    )


def building_excess_failures(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each building's observed deficiencies with those expected from its device mix at fleet-wide rates.

    A ``ratio`` above 1 means the building has more failures than its device mix predicts. Deficiencies of a type
    that was never inspected in the building are excluded.
    """
    tables = Tables(spark, source)
    sides = {
        "failures": failures(tables, *BUILDING_TYPE_KEYS, "id"),
        "devices": sightings(tables, *BUILDING_TYPE_KEYS, "id"),
    }
    building_type_counts = materialize(
        count_distinct_per_side(sides, BUILDING_TYPE_KEYS).where(F.col("devices") > 0)
    )
    fleet_rates = building_type_counts.groupBy("device_type").agg(
        (F.sum("failures") / F.sum("devices")).alias("fleet_rate")
    )
    by_building = skew_join(
        building_type_counts, materialize(fleet_rates), "device_type"
    ).groupBy("building_id")
    building_totals = by_building.agg(
        F.sum("devices").alias("device_count"),
        F.sum("failures").alias("observed"),
        F.sum(F.col("devices") * F.col("fleet_rate")).alias("expected"),
    )
    return building_totals.withColumn("ratio", F.try_divide("observed", "expected"))


def _trailing_count_deltas(
    df: DataFrame, date_column: str, count_column: str
) -> DataFrame:
    """Emit +1 and -1 deltas whose running sum by month is a customer's trailing count of distinct ids.

    An id is counted for twelve months from each month in which it appears. Each interval starts no earlier than
    the end of the id's previous one, which avoids both double counting and exploding the id into twelve windows.
    """
    id_months = df.select("tenant_id", "id", month_start(date_column).alias("month"))
    distinct_id_months = repartition_for_grouping(
        id_months, "tenant_id", "id"
    ).distinct()
    intervals = distinct_id_months.withColumn(
        "leaves", F.add_months("month", TRAILING_MONTHS)
    )
    previous_end = F.lag("leaves").over(
        Window.partitionBy("tenant_id", "id").orderBy("month")
    )
    intervals = intervals.withColumn("enters", F.greatest("month", previous_end))
    increment = F.struct(F.col("enters").alias("month"), F.lit(1).alias(count_column))
    decrement = F.struct(F.col("leaves").alias("month"), F.lit(-1).alias(count_column))
    return intervals.select("tenant_id", F.inline(F.array(increment, decrement)))


def _with_failure_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "failure_rate", per_hundred("failure_count", "device_count")
    )
