"""Row filters and predicates for reports."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.dates import start_of_day
from emberline.functions.missing import UNKNOWN
from emberline.period import Period


def allowlist_filter(
    df: DataFrame,
    column: str,
    allowed: DataFrame | Iterable[str],
    collation: str | None = None,
) -> DataFrame:
    """Keep rows whose ``column`` is in the allowlist. Duplicate and null entries have no effect.

    ``allowed`` is a single-column DataFrame or a short list; only a list is pushed down to a database.
    Strings must match exactly unless a ``collation`` such as ``UNICODE_CI_AI`` is given.
    """

    def collated_col(name: str) -> Column:
        return F.collate(name, collation) if collation else F.col(name)

    if not isinstance(allowed, DataFrame):
        return df.where(collated_col(column).isin(list(allowed)))
    return df.join(
        allowed.toDF("_allowed"),
        collated_col(column) == collated_col("_allowed"),
        "left_semi",
    )


def in_period(column: str, period: Period) -> Column:
    """Check whether a timestamp is between the period's start (inclusive) and its run date (exclusive)."""
    return (F.col(column) >= start_of_day(period.start)) & (
        F.col(column) < start_of_day(period.run_date)
    )


def date_range_filter(df: DataFrame, column: str, period: Period) -> DataFrame:
    """Keep rows whose ``column`` falls within ``period``."""
    return df.where(in_period(column, period))


def in_key_range(column: str, keys: DataFrame) -> Column:
    """Check whether ``column`` is between the minimum and maximum of the first column of ``keys``.

    Unlike a join on the keys, this predicate is pushed down to the file scan, which skips data outside the range.
    """
    key, key_type = keys.dtypes[0]
    bounds = keys.agg(F.min(key).cast("string"), F.max(key).cast("string")).first()
    return F.col(column).between(*(F.lit(bound).cast(key_type) for bound in bounds))


def model_filter(devices: DataFrame, models: Iterable[str]) -> DataFrame:
    """Keep devices whose model exactly matches one of ``models`` (case-sensitive)."""
    return devices.where(F.col("model").isin(list(models)))


def drop_unresolved(
    df: DataFrame, columns: Iterable[str], sentinel: str = UNKNOWN
) -> DataFrame:
    """Drop rows where any of ``columns`` equals ``sentinel``. Nulls do not match the sentinel."""
    for column in columns:
        df = df.where(~F.col(column).eqNullSafe(sentinel))
    return df


def vertex_type_filter(
    vertices: DataFrame, vertex_type: str, negate: bool = False
) -> DataFrame:
    """Keep vertices of exactly this type or, with ``negate``, all others, including those with a null type."""
    matches = F.col("type").eqNullSafe(vertex_type)
    return vertices.where(~matches if negate else matches)


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, which defaults to all columns.

    Unlike ``DataFrame.dropna``, this filter is pushed down through joins and into the file scan.
    """
    return df.where(all_not_null(columns or df.columns))


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all ``columns`` are non-null."""
    return reduce(and_, (F.col(column).isNotNull() for column in columns))
