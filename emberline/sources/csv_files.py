"""Read and write spreadsheet-compatible CSV files that round-trip text losslessly."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

# Multiline CSV files are not splittable across tasks, and a worksheet's row limit is only
# slightly higher than this anyway.
MAX_ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # If unset, this defaults to the NUL character, which would then be dropped from values.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def serialize_nested_columns(df: DataFrame) -> DataFrame:
    """Serialize array, map and struct columns to JSON strings, since CSV does not support nested types."""
    nested_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (ArrayType, MapType, StructType))
    ]
    return df.withColumns({name: F.to_json(name) for name in nested_columns})


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that writes nulls as empty fields, quotes empty strings and doubles embedded quotes."""
    return df.write.format("csv").options(
        maxRecordsPerFile=MAX_ROWS_PER_FILE, **_CSV_OPTIONS
    )


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader for files written by :func:`csv_writer` that fails on malformed records."""
    # With the default nullValue, Spark would also read a quoted empty string as null.
    null_sentinel = uuid4().hex
    return spark.read.format("csv").options(
        multiLine="true", mode="FAILFAST", nullValue=null_sentinel, **_CSV_OPTIONS
    )
