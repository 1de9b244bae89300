"""Filter steps of the reports, exposed as individual jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.dates import date_slice
from emberline.operators.filters import (
    date_range_filter,
    drop_unresolved,
    model_filter,
    vertex_type_filter,
)
from emberline.operators.joins import join_tenants
from emberline.operators.ownership import BUILDING_VERTEX_TYPE
from emberline.operators.shaping import select_and_rename, union_all
from emberline.operators.skew import skew_join
from emberline.period import (
    DEFAULT_PERIOD,
    DEFICIENCY_SLICE_MONTHS,
    DEVICE_SLICE_MONTHS,
    Period,
)
from emberline.plans.facts import SITE_KEYS, placements, vertices
from emberline.plans.reports.inventory import DEFAULT_MODELS
from emberline.plans.reports.scope import get_allowlisted_customers
from emberline.sources import files
from emberline.sources.allowlist import allowlist_source
from emberline.sources.tables import Source, Tables


def inspections_per_listed_name(spark: SparkSession, source: Source) -> DataFrame:
    """Count the inspections matching each distinct name on the customer allowlist."""
    tables = Tables(spark, source)
    if isinstance(source, Mapping):
        allowlist = tables.customer_filter.dropna().distinct()
    else:
        allowlist = allowlist_source(
            spark, files.join(source, "customer_filter.parquet")
        )
    counts_by_customer = (
        tables.inspections.groupBy(F.col("tenant_id").alias("id"))
        .count()
        .join(tables.customers, "id")
    )
    counts_by_name = counts_by_customer.groupBy(
        F.col("name").alias("customer_name")
    ).agg(F.sum("count").alias("inspection_count"))
    return allowlist.join(counts_by_name, "customer_name", "left").fillna(0)


def deficiencies_of_listed_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the deficiency rows of allowlisted customers."""
    tables = Tables(spark, source)
    allowlisted_ids = select_and_rename(
        get_allowlisted_customers(tables), {"id": "tenant_id"}
    )
    return skew_join(
        tables.deficiencies, allowlisted_ids, "tenant_id", "left_semi"
    ).select(*tables.deficiencies.columns)


def deficiencies_in_period(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the deficiency rows last updated within the period."""
    return date_range_filter(
        Tables(spark, source).deficiencies, "last_updated_at", period
    )


def deficiencies_per_slice(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the bounds and deficiency row count of each non-empty date slice."""
    deficiencies_with_slice = deficiencies_in_period(
        spark, source, period=period
    ).withColumn(
        "slice", date_slice("last_updated_at", period, DEFICIENCY_SLICE_MONTHS)
    )
    return (
        deficiencies_with_slice.groupBy("slice")
        .agg(F.count("*").alias("row_count"))
        .select("slice.*", "row_count")
    )


def sites_slice_by_slice(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Union the distinct inspected sites of each slice. A site in several slices has its devices counted in each."""
    inspections = Tables(spark, source).inspections
    return union_all(
        date_range_filter(
            inspections, "end_date", Period(period_slice.start, period_slice.end)
        )
        .select(F.lit(period_slice.slice_id).alias("slice_id"), *SITE_KEYS)
        .distinct()
        for period_slice in period.slices(DEVICE_SLICE_MONTHS)
    )


def devices_of_listed_models(
    spark: SparkSession, source: Source, *, models: Sequence[str] = DEFAULT_MODELS
) -> DataFrame:
    """Return the registered devices whose model is in ``models``."""
    return model_filter(Tables(spark, source).v_devices, models)


def possible_parents(spark: SparkSession, source: Source) -> DataFrame:
    """Return the non-building vertices. Buildings with a misspelled or missing type are also included."""
    return vertex_type_filter(
        vertices(Tables(spark, source)), BUILDING_VERTEX_TYPE, negate=True
    ).select("_id", "type")


def resolved_devices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the registered devices with both a resolved customer and a resolved building."""
    tables = Tables(spark, source)
    joined_df = join_tenants(tables.v_devices, tables.tenants).join(
        placements(tables), "_id"
    )
    ids_df = select_and_rename(
        joined_df,
        {"_id": "_id", "tenant_key": "customer_id", "ancestor_key": "building_id"},
    )
    return drop_unresolved(ids_df, ["customer_id", "building_id"])
