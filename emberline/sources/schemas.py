"""Schemas of the input tables. "Tenant" is a synonym for customer."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID_TYPE = LongType()
_TEXT_TYPE = StringType()
_TIMESTAMP_TYPE = TimestampNTZType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SCHEMAS = {
    # User-maintained lookup tables.
    "customer_filter": _build_schema(customer_name=_TEXT_TYPE),
    "lexicon": _build_schema(word=_TEXT_TYPE, tag=_TEXT_TYPE),
    # The inspection database.
    "customers": _build_schema(id=_ID_TYPE, name=_TEXT_TYPE),
    "buildings": _build_schema(id=_ID_TYPE, name=_TEXT_TYPE),
    "inspections": _build_schema(
        id=_ID_TYPE, tenant_id=_ID_TYPE, building_id=_ID_TYPE, end_date=_TIMESTAMP_TYPE
    ),
    "devices": _build_schema(
        id=_ID_TYPE,
        inspection_id=_ID_TYPE,
        type=_TEXT_TYPE,
        manufacturer=_TEXT_TYPE,
        model=_TEXT_TYPE,
    ),
    "deficiencies": _build_schema(
        id=_ID_TYPE,
        tenant_id=_ID_TYPE,
        building_id=_ID_TYPE,
        device_type=_TEXT_TYPE,
        device_description=_TEXT_TYPE,
        summary_status=_TEXT_TYPE,
        last_updated_at=_TIMESTAMP_TYPE,
    ),
    "deficiency_stages": _build_schema(
        deficiency_id=_ID_TYPE, failure_types=_TEXT_TYPE, note=_TEXT_TYPE
    ),
    # The device register: a directed graph with edges from parent (owner) to child.
    "tenants": _build_schema(_key=_TEXT_TYPE, name=_TEXT_TYPE),
    "v_buildings": _build_schema(
        _id=_TEXT_TYPE, _key=_TEXT_TYPE, type=_TEXT_TYPE, name=_TEXT_TYPE
    ),
    "v_devices": _build_schema(
        _id=_TEXT_TYPE,
        tenant_key=_TEXT_TYPE,
        instance_id=_TEXT_TYPE,
        type=_TEXT_TYPE,
        manufacturer=_TEXT_TYPE,
        make=_TEXT_TYPE,
        model=_TEXT_TYPE,
        serial=_TEXT_TYPE,
        created=_TEXT_TYPE,
    ),
    "owns": _build_schema(_from=_TEXT_TYPE, _to=_TEXT_TYPE),
}

# The event-time column of each table that has one.
DATE_COLUMNS = {"inspections": "end_date", "deficiencies": "last_updated_at"}

# Child tables that inherit their customer and date from a parent, mapped to (parent table, foreign key).
PARENT_REFERENCES = {
    "devices": ("inspections", "inspection_id"),
    "deficiency_stages": ("deficiencies", "deficiency_id"),
}

DATABASE_TABLES = ("customers", "buildings", *DATE_COLUMNS, *PARENT_REFERENCES)
