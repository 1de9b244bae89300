"""The allowlist of customers to include in reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.sources import files


def allowlist_source(
    spark: SparkSession,
    path: files.Location,
    file_format: str = "parquet",
    column: str = "customer_name",
) -> DataFrame:
    """Read the distinct, non-null customer names from one column of a table, such as a worksheet saved as CSV."""
    reader = spark.read.format(file_format).options(**files.STRICT_READ)
    if file_format == "csv":
        reader = reader.options(header="true", escape='"', multiLine="true")
    names_df = reader.load(os.fspath(path)).select(
        F.col(column).cast("string").alias("customer_name")
    )
    return names_df.dropna().distinct()
