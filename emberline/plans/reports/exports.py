"""Exports of source tables to a report folder for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.filters import date_range_filter
from emberline.operators.shaping import union_all
from emberline.period import DEFAULT_PERIOD, Period
from emberline.sources.files import Location
from emberline.sources.report_folder import ReportFolder
from emberline.sources.schemas import DATE_COLUMNS
from emberline.sources.tables import Source, Tables


def stage_notes_csv_export(
    spark: SparkSession, source: Source, *, report_dir: Location | None = None
) -> DataFrame:
    """Write the technicians' notes to the CSV table ``stage_notes`` and return the rows read back from it.

    The round trip preserves line breaks, quotes, padding and the distinction between null and the empty string.
    """
    tables = Tables(spark, source)
    tables.require("deficiency_stages")
    return ReportFolder(spark, report_dir).save(
        "stage_notes", tables.deficiency_stages, "csv"
    )


def report_sink(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    report_dir: Location | None = None,
) -> DataFrame:
    """Copy inspections and deficiencies to a report folder, then overwrite the deficiencies with those in the period.

    Returns the row counts of the two written tables, by table and calendar year.
    """
    tables = Tables(spark, source)
    tables.require(*DATE_COLUMNS)
    folder = ReportFolder(spark, report_dir)
    for name in DATE_COLUMNS:
        folder.save(name, tables.read(name))
    folder.save(
        "deficiencies",
        date_range_filter(tables.deficiencies, "last_updated_at", period),
    )

    table_years = union_all(
        folder.read(name).select(
            F.lit(name).alias("table_name"), F.year(DATE_COLUMNS[name]).alias("year")
        )
        for name in folder.table_names()
        if name in DATE_COLUMNS
    )
    return table_years.groupBy("table_name", "year").agg(
        F.count("*").alias("row_count")
    )
