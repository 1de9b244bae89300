"""Equipment failure rates by age, derived from the register's creation years and the failure history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.dates import parse_creation_year
from emberline.functions.device_types import singularize_type
from emberline.functions.text import normalize_text
from emberline.operators.filters import date_range_filter, drop_nulls
from emberline.operators.joins import join_names, join_tenants
from emberline.period import DEFAULT_PERIOD, Period
from emberline.plans.facts import SITE_KEYS, failures, placements
from emberline.plans.reports.scope import GROUP, NAME_COLUMNS
from emberline.sources.scratch import materialize
from emberline.sources.tables import Source, Tables


def failure_rate_by_age(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute annual deficiencies per 100 registered devices, by device type and age in years.

    The two sources are joined on device type, customer name and building name, ignoring case and surrounding
    whitespace. A device is at risk in each calendar year after its creation year; years only partly within the
    period are prorated. Deficiencies do not identify a device, so each is allocated equally among the matching
    devices at risk in the year of its earliest date at that building. It is excluded if there are no such
    devices, or if that date is outside the period.
    """
    tables = Tables(spark, source)
    group_year_keys = [*GROUP, "year"]
    cohorts = materialize(_count_units_by_cohort(tables))
    exposure = cohorts.select("*", F.inline(_year_coverage(period))).where(
        F.col("year") > F.col("created_in")
    )
    at_risk = exposure.groupBy(*group_year_keys).agg(F.sum("units").alias("at_risk"))
    with_deficiencies = exposure.join(
        at_risk.join(_count_new_deficiencies(tables, period), group_year_keys),
        group_year_keys,
        "left",
    )
    by_age = with_deficiencies.groupBy(
        "device_type", (F.col("year") - F.col("created_in")).alias("age_years")
    ).agg(
        F.sum(F.col("units") * F.col("coverage")).alias("device_years"),
        F.coalesce(
            F.sum(F.col("units") / F.col("at_risk") * F.col("raised")), F.lit(0.0)
        ).alias("failures"),
    )
    return by_age.withColumn(
        "failure_rate", 100 * F.col("failures") / F.col("device_years")
    )


def _count_units_by_cohort(tables: Tables) -> DataFrame:
    """Count registered ``units`` by customer, building, device type and creation year (``created_in``)."""
    cohort_columns = singularize_type("type").alias("device_type"), parse_creation_year(
        "created"
    ).alias("created_in")
    devices = tables.v_devices.select("_id", "tenant_key", *cohort_columns)
    with_buildings = drop_nulls(devices).join(
        placements(tables).withColumnRenamed("ancestor_name", "building_name"), "_id"
    )
    with_names = _with_normalized_names(join_tenants(with_buildings, tables.tenants))
    return with_names.groupBy(*GROUP, "created_in").agg(F.count("*").alias("units"))


def _count_new_deficiencies(tables: Tables, period: Period) -> DataFrame:
    """Count newly ``raised`` deficiencies by customer, building, device type and ``year``."""
    deficiencies = failures(tables, "id", *SITE_KEYS, "device_type", "last_updated_at")
    with_names = _with_normalized_names(
        join_names(deficiencies, tables.customers, tables.buildings)
    )
    first_seen = with_names.groupBy(*GROUP, "id").agg(
        F.min("last_updated_at").alias("raised_at")
    )
    by_year = date_range_filter(first_seen, "raised_at", period).groupBy(
        *GROUP, F.year("raised_at").alias("year")
    )
    return by_year.agg(F.count("*").alias("raised"))


def _with_normalized_names(df: DataFrame) -> DataFrame:
    return drop_nulls(df, *NAME_COLUMNS).withColumns(
        {name: normalize_text(name) for name in NAME_COLUMNS}
    )


def _year_coverage(period: Period) -> Column:
    """Build an array of each ``year`` overlapping the period and its ``coverage``, the fraction of days included."""
    year_structs = []
    for year in range(
        period.start.year, (period.run_date - timedelta(days=1)).year + 1
    ):
        year_start = date(year, 1, 1)
        next_year_start = date(year + 1, 1, 1)
        coverage = (
            min(next_year_start, period.run_date) - max(year_start, period.start)
        ) / (next_year_start - year_start)
        year_structs.append(
            F.struct(F.lit(year).alias("year"), F.lit(coverage).alias("coverage"))
        )
    return F.array(*year_structs)
