"""Helpers for selecting and restructuring columns and for unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.missing import blank_if_null


def select_and_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select the columns in ``column_mapping``, in that order, and rename them."""
    return df.select(*_alias_columns(column_mapping))


def build_struct(column_mapping: Mapping[str, str]) -> Column:
    """Build a struct from the columns in ``column_mapping``, using the new names as field names."""
    return F.struct(*_alias_columns(column_mapping))


def flatten_structs(df: DataFrame, struct_columns: Iterable[str]) -> DataFrame:
    """Select all fields of ``struct_columns`` as top-level columns."""
    return df.select(*(f"{name}.*" for name in struct_columns))


def fill_nulls_with_blank(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast ``columns`` to strings for display, replacing nulls with empty strings."""
    return df.withColumns({column: blank_if_null(column) for column in columns})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _alias_columns(column_mapping: Mapping[str, str]) -> list[Column]:
    return [F.col(old).alias(new) for old, new in column_mapping.items()]
