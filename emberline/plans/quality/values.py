"""Profiling and validation of string columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.dates import parse_creation_year, parse_timestamp
from emberline.operators.shaping import union_all
from emberline.operators.summaries import most_common
from emberline.sources.files import Location
from emberline.sources.report_folder import ReportFolder
from emberline.sources.tables import Source, Tables

PROFILED_COLUMNS = {
    "devices": ["type", "manufacturer", "model"],
    "deficiencies": ["device_type", "device_description", "summary_status"],
    "deficiency_stages": ["failure_types", "note"],
    "v_devices": ["type", "manufacturer", "model"],
}


def column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the completeness, cardinality and skew of each string column that the reports group by.

    Counts are exact and include duplicate rows. A blank value is empty or contains only spaces.
    """
    tables = Tables(spark, source)
    return union_all(
        _profile_column(tables, table, column)
        for table, columns in PROFILED_COLUMNS.items()
        for column in columns
    )


def created_text_check(
    spark: SparkSession, source: Source, *, report_dir: Location | None = None
) -> DataFrame:
    """Classify each device's creation timestamp as ``strict``, ``lenient``, ``bad`` or ``missing``.

    A ``lenient`` value starts with a valid date but does not exactly match ``yyyy-MM-ddTHH:mm:ss``. The ``bad``
    rows are also written to the ``created_quarantine`` table.
    """
    parsed = Tables(spark, source).v_devices.select(
        "_id",
        "created",
        parse_timestamp("created", strict=True).alias("created_at"),
        parse_creation_year("created").alias("year"),
    )
    parse_status = (
        F.when(F.col("created").isNull(), "missing")
        .when(F.col("created_at").isNotNull(), "strict")
        .when(F.col("year").isNotNull(), "lenient")
        .otherwise("bad")
    )
    classified = parsed.select(
        "_id", "created", parse_status.alias("verdict"), "created_at", "year"
    )
    ReportFolder(spark, report_dir).save(
        "created_quarantine", classified.where(F.col("verdict") == "bad")
    )
    return classified


def _profile_column(tables: Tables, table: str, column: str) -> DataFrame:
    """Return a single-row profile of ``column``, scanning only that column."""
    value_counts = (
        tables.read(table)
        .groupBy(F.col(column).alias("value"))
        .agg(F.count("*").alias("rows"))
    )
    value, frequency = F.col("value"), F.col("rows")
    return value_counts.agg(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.zeroifnull(F.sum(frequency)).alias("row_count"),
        F.zeroifnull(F.sum(F.when(value.isNull(), frequency))).alias("null_count"),
        F.zeroifnull(F.sum(F.when(F.trim(value) == "", frequency))).alias(
            "blank_count"
        ),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        most_common("value", "rows").alias("top_value"),
        F.max(F.when(value.isNotNull(), frequency)).alias("top_count"),
    )
