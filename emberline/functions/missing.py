"""Expressions for representing missing values in reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def fill_null_struct(
    struct: Column, fields: Iterable[str], fill_value: str = UNKNOWN
) -> Column:
    """Replace a null ``struct`` with one that has all ``fields`` set to ``fill_value``.

    Null fields inside a non-null struct are left unchanged.
    """
    return F.coalesce(
        struct, F.struct(*(F.lit(fill_value).alias(field) for field in fields))
    )


def empty_to_null(array: Column) -> Column:
    """Replace an empty array with null. Unlike ``when``, this evaluates an expensive ``array`` only once."""
    return F.get(F.filter(F.array(array), lambda values: F.size(values) > 0), 0)


def blank_if_null(column: str) -> Column:
    """Cast a column to string for display, replacing null with ``''``."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
