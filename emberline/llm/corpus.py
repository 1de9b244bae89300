"""Helpers for reading corpus tables and joining results back to document rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.sources import files

# ASCII whitespace characters that delimit words and pad lines.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, folder: files.Location, name: str) -> DataFrame:
    """Read the table ``NAME.parquet`` from ``folder``."""
    return spark.read.options(**files.STRICT_READ).parquet(
        files.join(folder, f"{name}.parquet")
    )


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(r"\S+")).cast("long")


def hash128(value: Column | str) -> Column:
    """Return a 128-bit hash as a struct, wide enough to use as a surrogate key at any corpus size."""
    return F.struct(
        *(F.xxhash64(F.lit(field), value).alias(field) for field in ("high", "low"))
    )


def document_key(*extra_columns: Column | str) -> Column:
    """Build a compact, non-null key from ``doc_id`` and a hash of the text and any ``extra_columns``.

    The key distinguishes different rows with duplicate or null IDs, and sorts by ID with nulls last.
    """
    key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
        F.xxhash64(text_or_empty(), *extra_columns).alias("content"),
    )
    # Make the fields nullable to match a written table's schema, so joins need no cast and reuse the partitioning.
    return key.cast("struct<unnamed: boolean, id: long, content: long>")


def doc_id_from_key(key: Column) -> Column:
    """Extract the ``doc_id`` from a :func:`document_key`."""
    return F.when(~key["unnamed"], key["id"])


def wrap_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``columns`` alongside it, avoiding name collisions."""
    return docs.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unwrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Undo :func:`wrap_rows`. Each of ``columns`` replaces the original column of that name, or is appended."""
    field_names = rows.schema["row"].dataType.names
    row_columns = [
        columns.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in field_names
    ]
    return rows.select(
        *row_columns, *(column.alias(name) for name, column in columns.items())
    )
