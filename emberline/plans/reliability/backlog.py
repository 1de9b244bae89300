"""Deficiency backlog and resolution metrics, keyed by customer and id. Rows with a null timestamp are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.dates import (
    calendar_date,
    start_of_day,
    month_start,
    period_months,
)
from emberline.functions.status import is_latest_status_closed, is_closed
from emberline.operators.filters import drop_nulls
from emberline.period import DEFAULT_PERIOD, Period, add_months
from emberline.sources.tables import Source, Tables


def open_deficiency_aging(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count each customer's open deficiencies as of the run date, by age bucket.

    A deficiency is open unless a row at its latest timestamp is resolved or dismissed. Age is measured from its
    earliest row, even if it was closed and reopened since.
    """
    history = drop_nulls(Tables(spark, source).deficiencies, "tenant_id")
    by_deficiency = history.where(
        F.col("last_updated_at") < start_of_day(period.run_date)
    ).groupBy("tenant_id", "id")
    age_days = F.datediff(F.lit(period.run_date), F.min("last_updated_at").cast("date"))
    deficiencies = by_deficiency.agg(
        is_latest_status_closed().alias("closed"), age_days.alias("age")
    )

    age = F.col("age")
    by_customer = deficiencies.where(~F.col("closed")).groupBy("tenant_id")
    return by_customer.agg(
        F.count("*").alias("open_count"),
        F.count_if(age <= 30).alias("days_up_to_30"),
        F.count_if(age.between(31, 90)).alias("days_31_to_90"),
        F.count_if(age.between(91, 365)).alias("days_91_to_365"),
        F.count_if(age > 365).alias("days_over_365"),
        F.max(age).alias("oldest_days"),
    )


def open_backlog_by_month(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each customer's month-end backlog, with the number of deficiencies that entered and were cleared.

    Each deficiency is evaluated only in months where it has an update; the backlog is the running sum of the deltas.
    """
    tables = Tables(spark, source)
    first_month = period.start.replace(day=1)
    # Clamp all earlier history to the month before the period, which sets the opening backlog.
    opening_month = add_months(first_month, -1)
    month = F.greatest(month_start("last_updated_at"), F.lit(opening_month)).alias(
        "month"
    )
    history = drop_nulls(tables.deficiencies, "tenant_id", "last_updated_at")
    states = history.groupBy("tenant_id", "id", month).agg(
        (~is_latest_status_closed()).cast("int").alias("open")
    )

    was_open = F.lag("open", default=0).over(
        Window.partitionBy("tenant_id", "id").orderBy("month")
    )
    changes = states.withColumn("change", F.col("open") - was_open).groupBy(
        "tenant_id", "month"
    )
    monthly_changes = changes.agg(
        F.count_if(F.col("change") > 0).alias("entered"),
        F.count_if(F.col("change") < 0).alias("cleared"),
    )

    all_months = F.explode(period_months(Period(opening_month, period.run_date))).alias(
        "month"
    )
    month_spine = tables.customers.select(F.col("id").alias("tenant_id"), all_months)
    open_count = F.sum(F.col("entered") - F.col("cleared")).over(
        Window.partitionBy("tenant_id").orderBy("month")
    )
    backlog = (
        month_spine.join(monthly_changes, ["tenant_id", "month"], "left")
        .fillna(0)
        .withColumn("open_count", open_count)
    )
    return backlog.where(F.col("month") >= first_month).select(
        "tenant_id", "month", "open_count", "entered", "cleared"
    )


def deficiency_resolution_times(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Summarize the days to first closure and the number of reopened deficiencies for each customer.

    Only deficiencies recorded as open and then closed before the run date are included.
    """
    updated_at = F.col("last_updated_at")
    history = drop_nulls(Tables(spark, source).deficiencies, "tenant_id").where(
        updated_at < start_of_day(period.run_date)
    )
    lifecycles = history.groupBy("tenant_id", "id").agg(
        F.min(updated_at).alias("raised_at"),
        F.min(F.when(is_closed(), updated_at)).alias("closed_at"),
        F.max(F.when(~is_closed(), updated_at)).alias("last_open_at"),
    )
    days_to_close = F.datediff(calendar_date("closed_at"), calendar_date("raised_at"))
    by_customer = lifecycles.where(F.col("closed_at") > F.col("raised_at")).groupBy(
        "tenant_id"
    )
    return by_customer.agg(
        F.count("*").alias("closed_count"),
        F.avg(days_to_close).alias("mean_days"),
        # Spark keeps one count per distinct value, so the aggregation buffer is bounded by the date range in days.
        F.median(days_to_close).alias("median_days"),
        F.max(days_to_close).alias("max_days"),
        F.count_if(F.col("last_open_at") > F.col("closed_at")).alias("reopened_count"),
    )
