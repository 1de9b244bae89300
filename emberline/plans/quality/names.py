"""Data quality checks on names, the only join key between the customer filter and the two sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.text import (
    normalize_unaccented,
    normalize_text,
    keep_alphanumeric,
)
from emberline.operators.filters import drop_nulls
from emberline.operators.joins import join_inspections, join_names
from emberline.operators.shaping import union_all
from emberline.operators.skew import skew_join, repartition_for_grouping
from emberline.operators.summaries import most_common, count_distinct_per_side
from emberline.plans.facts import SITE_KEYS
from emberline.plans.reports.scope import NAME_COLUMNS
from emberline.sources.scratch import materialize
from emberline.sources.tables import Source, Tables


def customer_filter_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that each customer filter entry matches in both sources.

    The ``loose_`` counts ignore case, accents and surrounding spaces, which exposes misspelled entries.
    """
    tables = Tables(spark, source)
    count_columns = ["deficiency_rows", "inventory_rows"]
    customer_counts = union_all(
        [
            _count_deficiencies_per_customer(tables),
            _count_devices_per_tenant(tables, "inventory_rows"),
        ]
    )
    exact_counts = customer_counts.groupBy(F.col("name").alias("customer_name")).agg(
        *(F.sum(column).alias(column) for column in count_columns)
    )
    by_loose_name = customer_counts.groupBy(
        normalize_unaccented("name").alias("loose_name")
    )
    loose_counts = by_loose_name.agg(
        *(F.sum(column).alias(f"loose_{column}") for column in count_columns)
    )

    entries = (
        drop_nulls(tables.customer_filter)
        .groupBy("customer_name")
        .agg(F.count("*").alias("times_listed"))
    )
    with_exact_counts = entries.join(exact_counts, "customer_name", "left").withColumn(
        "loose_name", normalize_unaccented("customer_name")
    )
    return (
        with_exact_counts.join(loose_counts, "loose_name", "left")
        .drop("loose_name")
        .fillna(0)
    )


def customer_source_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Match database customers to device registry tenants by name, and compare their device counts.

    Matching ignores case and surrounding spaces. ``status`` shows whether a name exists in only one source
    or is ``respelled``, in which case a single customer filter entry cannot match it in both.
    """
    tables = Tables(spark, source)
    name_key = normalize_text("name").alias("name_key")
    customers = drop_nulls(tables.customers, "name").select(
        F.col("id").alias("tenant_id"), "name", name_key
    )
    tenants = drop_nulls(
        _count_devices_per_tenant(tables, "registered_devices"), "name"
    ).select("*", name_key)
    inspections = materialize(
        skew_join(tables.inspections, customers, "tenant_id").select("id", "name_key")
    )
    inspected_devices = repartition_for_grouping(
        join_inspections(tables.devices, inspections).select("name_key", "id")
    )
    inspected_counts = inspected_devices.groupBy("name_key").agg(
        F.count_distinct("id").alias("inspected_devices")
    )

    customer_count = F.count("tenant_id")
    tenant_count = F.count("_key")
    status = (
        F.when(tenant_count == 0, "customers_only")
        .when(customer_count == 0, "tenants_only")
        .when(F.min("name") == F.max("name"), "same")
        .otherwise("respelled")
    )
    by_name = union_all([customers, tenants, inspected_counts]).groupBy("name_key")
    return by_name.agg(
        customer_count.alias("customer_count"),
        tenant_count.alias("tenant_count"),
        F.zeroifnull(F.sum("inspected_devices")).alias("inspected_devices"),
        F.zeroifnull(F.sum("registered_devices")).alias("registered_devices"),
        status.alias("status"),
    )


def merged_building_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return the (customer name, building name) pairs under which the reports merge multiple sites.

    A site is a (tenant id, building id) pair. Each row lists the ids involved and counts their distinct
    inspections and deficiencies across all dates.
    """
    tables = Tables(spark, source)
    fact_tables = {
        "inspection_count": tables.inspections,
        "deficiency_count": tables.deficiencies,
    }
    sites = union_all(df.select(*SITE_KEYS) for df in fact_tables.values()).distinct()
    named_sites = materialize(
        drop_nulls(join_names(sites, tables.customers, tables.buildings))
    )
    duplicate_names = (
        named_sites.groupBy(*NAME_COLUMNS).count().where(F.col("count") > 1)
    )
    merged_sites = skew_join(named_sites, duplicate_names, NAME_COLUMNS, "left_semi")

    site_ids = merged_sites.groupBy(*NAME_COLUMNS).agg(
        F.count("*").alias("site_count"),
        F.sort_array(F.collect_set("tenant_id")).alias("tenant_ids"),
        F.sort_array(F.collect_set("building_id")).alias("building_ids"),
    )
    counts = count_distinct_per_side(
        {
            name: skew_join(df, merged_sites, SITE_KEYS)
            for name, df in fact_tables.items()
        },
        NAME_COLUMNS,
    )
    return site_ids.join(counts, NAME_COLUMNS)


def manufacturer_spelling_map(spark: SparkSession, source: Source) -> DataFrame:
    """Map each manufacturer spelling to the most frequent spelling with the same alphanumeric characters.

    Frequencies include both inspected and registered devices. ``canonical`` is null for a spelling with no
    alphanumeric characters.
    """
    tables = Tables(spark, source)
    manufacturers = union_all(
        df.select("manufacturer") for df in (tables.devices, tables.v_devices)
    ).toDF("spelling")
    spelling_counts = (
        drop_nulls(manufacturers)
        .groupBy("spelling")
        .agg(F.count("*").alias("row_count"))
    )
    spellings = materialize(
        spelling_counts.withColumn("match_key", keep_alphanumeric("spelling"))
    )
    top_spellings = spellings.groupBy("match_key").agg(
        most_common("spelling", "row_count").alias("commonest")
    )
    canonical = F.when(F.col("match_key") != "", F.col("commonest")).alias("canonical")
    return skew_join(spellings, top_spellings, "match_key").select(
        *spellings.columns, canonical
    )


def _count_deficiencies_per_customer(tables: Tables) -> DataFrame:
    counts = tables.deficiencies.groupBy(F.col("tenant_id").alias("id")).agg(
        F.count("*").alias("deficiency_rows")
    )
    return tables.customers.join(counts, "id", "left")


def _count_devices_per_tenant(tables: Tables, count_column: str) -> DataFrame:
    counts = tables.v_devices.groupBy(F.col("tenant_key").alias("_key")).agg(
        F.count("*").alias(count_column)
    )
    return tables.tenants.join(counts, "_key", "left")
