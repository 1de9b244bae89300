"""Installed base reports by model, age and manufacturer. Each row of the register counts as one device."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.dates import parse_creation_date, parse_creation_year
from emberline.functions.text import normalize_text_or_null
from emberline.operators.filters import drop_nulls
from emberline.operators.graph import with_endpoint_values
from emberline.operators.joins import join_tenants
from emberline.operators.summaries import most_common
from emberline.period import DEFAULT_PERIOD, Period, add_months
from emberline.plans.facts import placements
from emberline.sources.tables import Source, Tables

AGE_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}

# Accuracy for percentile_approx; the relative rank error of the age quantiles is 1 / AGE_ACCURACY.
AGE_ACCURACY = 2000


def installed_base_growth(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute yearly device additions and cumulative totals per customer and model.

    Years run without gaps from the model's first year through the year of the run date. ``growth`` is ``added``
    divided by the previous year's total.
    """
    end_year = period.run_date.year
    keys = ["tenant_key", "model"]
    devices = drop_nulls(Tables(spark, source).v_devices, *keys)
    dated_devices = devices.withColumn(
        "created_in", parse_creation_year("created")
    ).where(F.col("created_in") <= end_year)
    yearly_counts = dated_devices.groupBy(*keys, "created_in").count()

    # Forward-fill each year with additions across the gap up to the next such year.
    year_window = Window.partitionBy(*keys).orderBy("created_in")
    span_end = F.lead("created_in", default=end_year + 1).over(year_window) - 1
    spans = yearly_counts.withColumns(
        {"installed": F.sum("count").over(year_window), "until": span_end}
    )
    filled_years = spans.withColumn(
        "year", F.explode(F.sequence("created_in", "until"))
    )
    added = F.when(F.col("year") == F.col("created_in"), F.col("count")).otherwise(0)
    growth = F.try_divide(added, F.col("installed") - added)
    return filled_years.select(
        *keys, "year", added.alias("added"), "installed", growth.alias("growth")
    )


def replacement_candidates(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    old_years: int = 10,
) -> DataFrame:
    """Return buildings where at least half of the dated devices are old, with the most common old model.

    A device is old if it was created at least ``old_years`` years before the run date. Devices are assigned to
    buildings in the same way as in the inventory.
    """
    tables = Tables(spark, source)
    cutoff = add_months(period.run_date, -12 * old_years)
    dated_devices = drop_nulls(
        tables.v_devices.withColumn("is_old", parse_creation_date("created") <= cutoff),
        "is_old",
    )
    building_columns = [
        F.col("ancestor_id").alias("building_vertex"),
        F.col("ancestor_name").alias("building_name"),
    ]
    old_model = F.when(F.col("is_old"), F.col("model")).alias("old_model")
    by_model = dated_devices.join(placements(tables), "_id").groupBy(
        *building_columns, old_model
    )
    model_counts = by_model.agg(
        F.count("*").alias("devices"), F.count_if("is_old").alias("old")
    )

    building_stats = model_counts.groupBy("building_vertex", "building_name").agg(
        F.sum("devices").alias("device_count"),
        F.sum("old").alias("old_count"),
        (F.sum("old") / F.sum("devices")).alias("old_share"),
        most_common("old_model", "old").alias("top_old_model"),
    )
    return building_stats.where(F.col("old_count") * 2 >= F.col("device_count"))


def approx_device_age_quantiles(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentiles of device age in days, by type and model.

    Percentiles are observed values, not interpolated. Devices without a creation date before the run date are
    excluded.
    """
    age = F.datediff(F.lit(period.run_date), parse_creation_date("created"))
    devices = drop_nulls(Tables(spark, source).v_devices, "type", "model")
    devices_with_age = devices.withColumn("age", age).where(F.col("age") > 0)
    by_model = devices_with_age.groupBy(F.col("type").alias("device_type"), "model")
    quantiles = F.percentile_approx("age", list(AGE_QUANTILES.values()), AGE_ACCURACY)
    return by_model.agg(
        F.count("*").alias("device_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(AGE_QUANTILES)),
    )


def manufacturer_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return the leading manufacturer and the Herfindahl concentration index per customer and device type.

    Manufacturers are compared ignoring case and surrounding whitespace. ``concentration`` is 1 if there is only one.
    """
    tables = Tables(spark, source)
    keys = ["tenant_key", "device_type"]
    devices = tables.v_devices.withColumns(
        {"device_type": F.col("type"), "maker": normalize_text_or_null("manufacturer")}
    )
    manufacturer_counts = (
        drop_nulls(devices, *keys, "maker").groupBy(*keys, "maker").count()
    )

    total = F.sum("count")
    share_stats = manufacturer_counts.groupBy(*keys).agg(
        total.alias("device_count"),
        F.count("*").alias("manufacturer_count"),
        most_common("maker", "count").alias("leader"),
        (F.max("count") / total).alias("leader_share"),
        (F.sum(F.pow("count", 2)) / F.pow(total, 2)).alias("concentration"),
    )
    return join_tenants(share_stats, tables.tenants).select(
        "tenant_key", "customer_name", *share_stats.columns[1:]
    )


def parent_child_models(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the links between each parent model and child model, including the maximum children per parent.

    This shows what a panel upgrade has to support. A child with multiple parents is counted under each.
    """
    tables = Tables(spark, source)
    devices = drop_nulls(tables.v_devices, "manufacturer", "model")
    products = devices.select(
        F.col("_id").alias("node"), F.struct("manufacturer", "model").alias("product")
    )
    edges = with_endpoint_values(
        tables.owns.where(F.col("_from") != F.col("_to")), products, "product"
    )
    keys = ["parent_manufacturer", "parent_model", "child_manufacturer", "child_model"]
    links = (
        edges.select("at_from.*", "at_to.*", "_from", "_to")
        .toDF(*keys, "_from", "_to")
        .distinct()
    )

    endpoint_counts = links.groupingSets(
        [[*keys, "_from"], [*keys, "_to"]], *keys, "_from", "_to"
    ).count()
    links_per_parent = F.when(F.col("_from").isNotNull(), F.col("count"))
    return endpoint_counts.groupBy(*keys).agg(
        F.sum(links_per_parent).alias("link_count"),
        F.count("_from").alias("parent_count"),
        F.count("_to").alias("child_count"),
        F.max(links_per_parent).alias("max_children"),
    )
