"""Grouped counts. Rows are partially aggregated before the shuffle, so skewed groups stay cheap."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.operators.filters import drop_nulls
from emberline.operators.shaping import union_all
from emberline.operators.skew import repartition_for_grouping

TOTAL_LABEL = "Grand Total"


def group_count(
    df: DataFrame, keys: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Count the non-null values per group. Rows with a null key are dropped."""
    return (
        drop_nulls(df, *keys)
        .groupBy(*keys)
        .agg(F.count(value_column).alias(output_column))
    )


def group_count_with_total(
    df: DataFrame, keys: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Compute :func:`group_count` over string keys, adding an ``is_total`` row unless there are no groups."""
    groups = drop_nulls(df, *keys).groupingSets([list(keys), []], *keys)
    counts = groups.agg(
        F.count(value_column).alias(output_column),
        (F.grouping_id() > 0).alias("is_total"),
    )
    labels = total_labels(keys)
    return counts.withColumns(
        {
            key: F.when(F.col("is_total"), labels[key]).otherwise(F.col(key))
            for key in keys
        }
    )


def total_labels(keys: Sequence[str]) -> dict[str, Column]:
    """Return the key values of a grand total row: ``TOTAL_LABEL`` for the first key and ``''`` for the rest."""
    return {
        key: F.lit("" if position else TOTAL_LABEL) for position, key in enumerate(keys)
    }


def pivot_count(
    df: DataFrame,
    keys: Sequence[str],
    pivot_column: str,
    value_column: str,
    output_columns: Mapping[str, str],
) -> DataFrame:
    """Cross-tabulate counts of non-null values; ``output_columns`` maps each pivot value to its column name.

    A cell is null if the group has no rows with that pivot value, and 0 if all their values are null.
    """
    groups = drop_nulls(df, *keys, pivot_column).groupBy(*keys)
    return (
        groups.pivot(pivot_column, list(output_columns))
        .agg(F.count(value_column))
        .toDF(*keys, *output_columns.values())
    )


def count_distinct_per_side(
    sides: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Count each side's distinct ids for every group present on any side, with 0 where a side has none.

    A union avoids a full outer join, whose skewed keys Spark cannot split.
    """
    return (
        repartition_for_grouping(union_sides(sides, [*keys, "id"]))
        .distinct()
        .groupBy(*keys)
        .agg(*count_per_side(sides))
    )


def union_sides(sides: Mapping[str, DataFrame], columns: Sequence[str]) -> DataFrame:
    """Union ``columns`` from all sides, adding a ``side`` column with the index of each row's source DataFrame."""
    return union_all(
        df.select(*columns, F.lit(index).alias("side"))
        for index, df in enumerate(sides.values())
    )


def count_per_side(sides: Mapping[str, DataFrame]) -> list[Column]:
    """Return one row-count aggregate per side, aliased to its name, for the output of :func:`union_sides`."""
    return [
        F.count_if(F.col("side") == index).alias(name)
        for index, name in enumerate(sides)
    ]


def most_common(value_column: str, count_column: str) -> Column:
    """Return an aggregate for the non-null value with the highest count, breaking ties by the smallest value."""
    sort_key = F.struct(
        (-F.col(count_column)).alias("rarity"), F.col(value_column).alias("value")
    )
    return F.min(F.when(F.col(value_column).isNotNull(), sort_key))["value"]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``rank``.

    Spark also applies the limit before the shuffle, so each task shuffles only a few rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= limit)
