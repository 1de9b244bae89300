"""Load document store collections exported as JSON Lines."""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from emberline.sources import files
from emberline.sources.report_folder import ReportFolder
from emberline.sources.schemas import SCHEMAS
from emberline.sources.scratch import materialize

COLLECTIONS = ("tenants", "v_buildings", "v_devices", "owns")

# Maps column names to their field names in the export, where the two differ.
EXPORT_FIELD_NAMES = {"tenant_key": "tenantKey", "instance_id": "instanceId"}

_CORRUPT_RECORD_COLUMN = "_broken_line"


class Documents(NamedTuple):
    rows: DataFrame
    broken_lines: DataFrame


def scan_documents(
    spark: SparkSession, path: files.Location, schema: StructType
) -> Documents:
    """Parse an export once and split it into valid documents and corrupt records.

    Missing fields are read as null and fields outside the schema are ignored. A corrupt record
    never produces a row, even a partially parsed one.
    """
    reader = spark.read.schema(
        StructType([*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())])
    )
    reader = reader.options(
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        **files.STRICT_READ,
    )
    parsed_df = materialize(reader.json(os.fspath(path)))
    return Documents(
        rows=parsed_df.where(F.col(_CORRUPT_RECORD_COLUMN).isNull()).drop(
            _CORRUPT_RECORD_COLUMN
        ),
        broken_lines=parsed_df.select(
            F.col(_CORRUPT_RECORD_COLUMN).alias("line")
        ).dropna(),
    )


def load_collection(
    spark: SparkSession,
    path: files.Location,
    name: str,
    *,
    report_dir: files.Location | None = None,
) -> DataFrame:
    """Load an export as the input table ``name``.

    Corrupt records are saved verbatim to the text table ``NAME_quarantine``.
    """
    fields = [
        StructField(EXPORT_FIELD_NAMES.get(field.name, field.name), field.dataType)
        for field in SCHEMAS[name]
    ]
    documents = scan_documents(spark, path, StructType(fields))
    ReportFolder(spark, report_dir).save(
        f"{name}_quarantine", documents.broken_lines, "text"
    )
    return documents.rows.toDF(*SCHEMAS[name].names)


def document_source(
    spark: SparkSession,
    folder: files.Location,
    *,
    report_dir: files.Location | None = None,
) -> dict[str, DataFrame]:
    """Load the device register from ``FOLDER/NAME.jsonl``, for use as a job's ``source``."""
    return {
        name: load_collection(
            spark, files.join(folder, f"{name}.jsonl"), name, report_dir=report_dir
        )
        for name in COLLECTIONS
    }
