"""Filters that restrict report inputs to allowlisted customers and the reporting period."""

from __future__ import annotations

from pyspark.sql import DataFrame

from emberline.functions.dates import slice_id
from emberline.operators.filters import (
    allowlist_filter,
    date_range_filter,
    in_key_range,
)
from emberline.operators.joins import join_inspections, join_names
from emberline.operators.skew import repartition_for_grouping
from emberline.period import DEFICIENCY_SLICE_MONTHS, DEVICE_SLICE_MONTHS, Period
from emberline.sources.scratch import materialize
from emberline.sources.tables import Tables

# The reports group by name, so a customer's buildings with the same name are aggregated together.
NAME_COLUMNS = ["customer_name", "building_name"]
GROUP = [*NAME_COLUMNS, "device_type"]


def get_allowlisted_customers(tables: Tables) -> DataFrame:
    """Return the customers whose name exactly matches an allowlist entry."""
    return allowlist_filter(tables.customers, "name", tables.customer_filter)


def listed_deficiencies(tables: Tables, period: Period) -> DataFrame:
    """Return in-scope deficiency rows with customer name, building name and ``slice_id``."""
    return _filter_to_scope(
        tables, tables.deficiencies, "last_updated_at", period, DEFICIENCY_SLICE_MONTHS
    )


def listed_devices(tables: Tables, period: Period) -> DataFrame:
    """Return in-scope device rows with customer name, building name, ``slice_id`` and the raw ``device_type``.

    Inspections are filtered and joined to the names first, so the much larger device table is joined only once.
    Materializing them gives the planner their actual size, which avoids shuffling the devices if they are small
    enough to broadcast.
    """
    inspections = _filter_to_scope(
        tables, tables.inspections, "end_date", period, DEVICE_SLICE_MONTHS
    )
    inspection_lookup = materialize(inspections.select("id", "slice_id", *NAME_COLUMNS))
    # Inspection ids tend to increase over time, so a key range filter can skip device files for short periods.
    devices = tables.devices.where(in_key_range("inspection_id", inspection_lookup))
    return join_inspections(
        devices.withColumnRenamed("type", "device_type"), inspection_lookup
    )


def deduplicate_per_slice(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of ``slice_id`` and ``columns``."""
    return repartition_for_grouping(df.select("slice_id", *columns)).distinct()


def _filter_to_scope(
    tables: Tables, df: DataFrame, date_column: str, period: Period, slice_months: int
) -> DataFrame:
    joined_df = join_names(
        date_range_filter(df, date_column, period),
        get_allowlisted_customers(tables),
        tables.buildings,
    )
    return joined_df.withColumn("slice_id", slice_id(date_column, period, slice_months))
