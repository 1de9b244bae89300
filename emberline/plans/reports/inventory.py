"""Inventory report: registered devices of selected models, mapped to buildings via the ownership graph."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.dates import parse_creation_year
from emberline.functions.missing import fill_null_struct
from emberline.operators.filters import (
    allowlist_filter,
    drop_unresolved,
    model_filter,
    drop_nulls,
)
from emberline.operators.joins import join_tenants
from emberline.operators.ordering import sort_by_customer
from emberline.operators.ownership import (
    PARENT_FIELDS,
    ancestor_lookup,
    get_building_vertices,
    build_parent_lookup,
)
from emberline.operators.shaping import (
    fill_nulls_with_blank,
    flatten_structs,
    build_struct,
)
from emberline.operators.summaries import pivot_count
from emberline.plans.facts import vertices
from emberline.sources.files import Location
from emberline.sources.report_folder import ReportFolder
from emberline.sources.scratch import materialize, scratch_scope
from emberline.sources.tables import Source, Tables

INPUTS = ("customer_filter", "tenants", "v_devices", "v_buildings", "owns")

# Model codes included in the inventory by default.
DEFAULT_MODELS = tuple(
    "4004 4005 4006 4008 4100 4100U 4010 4100ES 4010ES 4007ES P PH H PHC Duct AO AV VO SO SV".split()
)

PIVOT_KEYS = [
    "customer_name",
    "building_name",
    "device_type",
    "device_manufacturer",
    "year",
]

CUSTOMER_FIELDS = {"tenant_key": "customer_id", "customer_name": "customer_name"}
BUILDING_FIELDS = {"ancestor_key": "building_id", "ancestor_name": "building_name"}
DEVICE_FIELDS = {
    "instance_id": "device_id",
    "type": "device_type",
    "manufacturer": "device_manufacturer",
    "make": "device_make",
    "model": "device_model",
    "year": "year",
}


def inventory_raw(
    spark: SparkSession,
    source: Source,
    *,
    models: Sequence[str] = DEFAULT_MODELS,
    report_dir: Location | None = None,
) -> DataFrame:
    """Save and return the allowlisted customers' devices matching ``models``, with parent, building and year."""
    tables = Tables(spark, source)
    tables.require(*INPUTS)
    with scratch_scope(spark):
        return ReportFolder(spark, report_dir).save(
            "inventory_raw", build_device_list(tables, models)
        )


def inventory_pivot(
    spark: SparkSession,
    source: Source,
    *,
    models: Sequence[str] = DEFAULT_MODELS,
    report_dir: Location | None = None,
) -> DataFrame:
    """Count devices per model by allowlisted customer, building, type, manufacturer and creation year.

    Saves ``inventory_raw`` and a display-formatted ``inventory_pivot``. The returned DataFrame has a stable
    schema for downstream code: one numeric column for each of ``models``, even those absent from the data.
    """
    columns = get_model_column_names(models)
    tables = Tables(spark, source)
    tables.require(*INPUTS)
    return model_pivot(
        save_inventory(ReportFolder(spark, report_dir), tables, models), columns
    )


def save_inventory(
    folder: ReportFolder, tables: Tables, models: Iterable[str]
) -> DataFrame:
    """Publish the device list and its pivot together, and return the device list."""
    with scratch_scope(folder.spark), folder.together() as save:
        devices = save("inventory_raw", build_device_list(tables, models))
        save("inventory_pivot", format_inventory_pivot(devices))
    return devices


def build_device_list(tables: Tables, models: Iterable[str]) -> DataFrame:
    """Return one row per selected device with a resolved customer and building, sorted by customer."""
    tenants = allowlist_filter(tables.tenants, "name", tables.customer_filter)
    # The model filter applies only to the reported devices; their owners can be of any model.
    enriched_devices = enrich_devices(
        tables, join_tenants(model_filter(tables.v_devices, models), tenants)
    )
    return sort_by_customer(
        drop_unresolved(enriched_devices, ["customer_id", "building_id"])
    )


def enrich_devices(tables: Tables, devices: DataFrame) -> DataFrame:
    """Return the customer, parent, building and device attributes of ``devices``, dropping any with no building."""
    buildings = get_building_vertices(vertices(tables))
    # Any path to these devices ends with one of their incoming edges, so only those are needed for the last hop.
    incoming_edges = materialize(
        tables.owns.join(devices.select(F.col("_id").alias("_to")), "_to", "left_semi")
    )
    parents = build_parent_lookup(incoming_edges, vertices(tables), buildings)
    ancestors = ancestor_lookup(tables.owns, buildings, last_edges=incoming_edges)
    joined_df = devices.join(ancestors, "_id").join(parents, "_id", "left")
    struct_columns = {
        "customer": build_struct(CUSTOMER_FIELDS),
        "parent": fill_null_struct(F.col("parent"), PARENT_FIELDS.values()),
        "building": build_struct(BUILDING_FIELDS),
        "device": build_struct(DEVICE_FIELDS),
    }
    return flatten_structs(
        joined_df.withColumn("year", parse_creation_year("created")).withColumns(
            struct_columns
        ),
        struct_columns,
    )


def get_model_column_names(models: Iterable[str]) -> dict[str, str]:
    """Map each model to its pivot column name, such as ``model_4100es``, in sorted order."""
    columns = {
        model: "model_" + re.sub(r"\W", "_", model.lower())
        for model in sorted(models, key=str.lower)
    }
    if len(set(columns.values())) < len(columns):
        raise ValueError(f"the models must give distinct column names: {columns}")
    return columns


def model_pivot(devices: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot device counts by model, using the ``columns`` mapping from :func:`get_model_column_names`."""
    return pivot_count(devices, PIVOT_KEYS, "device_model", "device_id", columns)


def format_inventory_pivot(devices: DataFrame) -> DataFrame:
    """Return the sorted pivot for display, with columns only for observed models and nulls shown as blanks."""
    # The device list is already filtered to the requested models, so this collect is small.
    observed_models = (
        drop_nulls(devices, *PIVOT_KEYS).select("device_model").distinct().collect()
    )
    pivot = model_pivot(
        devices, get_model_column_names(row.device_model for row in observed_models)
    )
    return fill_nulls_with_blank(pivot, pivot.columns[len(PIVOT_KEYS) :]).orderBy(
        *PIVOT_KEYS
    )
