"""Read and validate the jobs' input tables."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.sources import files
from emberline.sources.schemas import SCHEMAS

# A directory containing each table as NAME.parquet (a file or directory), or a mapping from table name to a
# DataFrame or such a directory.
Source = files.Location | Mapping[str, DataFrame | files.Location]

STREAM_OPTIONS = {
    # This also limits how many duplicates of a row can reach a single task of a stateful operator.
    "maxBytesPerTrigger": str(4 * 1024**3),
    # By default, Spark ignores files more than a week older than the newest one.
    "maxFileAge": "36500d",
}


class MissingColumnsError(ValueError):
    """Raised when an input table is missing columns declared in its schema."""


class Tables:
    """Provides the tables of a source, each conformed to its declared schema."""

    customer_filter: DataFrame
    lexicon: DataFrame
    customers: DataFrame
    buildings: DataFrame
    inspections: DataFrame
    devices: DataFrame
    deficiencies: DataFrame
    deficiency_stages: DataFrame
    tenants: DataFrame
    v_buildings: DataFrame
    v_devices: DataFrame
    owns: DataFrame

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self.spark = spark
        self._origins = (
            dict(source)
            if isinstance(source, Mapping)
            else dict.fromkeys(SCHEMAS, source)
        )
        self._opened: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Return the table ``name``. Its files are listed once, on first access."""
        if name not in self._opened:
            if isinstance(self._origins[name], DataFrame):
                self._opened[name] = _conform_to_schema(self._origins[name], name)
            else:
                reader = self.spark.read.schema(SCHEMAS[name]).options(
                    **files.STRICT_READ
                )
                self._opened[name] = reader.parquet(self._path(name)).select(
                    *SCHEMAS[name].names
                )
        return self._opened[name]

    def stream(self, name: str) -> DataFrame:
        """Return the table as a file stream, or the streaming DataFrame supplied for it."""
        if isinstance(self._origins[name], DataFrame):
            return self.read(name)
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(
            **STREAM_OPTIONS, **files.STRICT_READ
        )
        path = self._path(name)
        if files.is_file(self.spark, path):
            # A file stream's literal path must be a directory, but a glob pattern can match a single file.
            path = files.join(self._origins[name], f"{{{name}}}.parquet")
        return reader.parquet(path).select(*SCHEMAS[name].names)

    def require(self, *names: str) -> None:
        """Validate that the tables exist and contain all their declared columns.

        With an explicit schema, a missing column is read as null, which would silently produce an empty report.
        """
        missing_columns = []
        for name in names:
            actual_columns = {column.lower() for column in self._stored_columns(name)}
            missing_columns += [
                f"{name}.{column}"
                for column in SCHEMAS[name].names
                if column not in actual_columns
            ]
        if missing_columns:
            raise MissingColumnsError(f"the input lacks {', '.join(missing_columns)}")

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the given tables overridden."""
        return Tables(self.spark, self._origins | overrides)

    def fingerprint(self, *names: str) -> str:
        """Return a digest that changes whenever one of the tables changes.

        Files are hashed by path, size and modification time without being opened. DataFrames are fully scanned.
        """
        checksums, paths = [], []
        for name in sorted(names):
            if isinstance(self._origins[name], DataFrame):
                checksums.append(checksum(self.read(name)))
            else:
                paths.append(self._path(name))
        if paths:
            files_df = self.spark.read.format("binaryFile").load(
                paths, recursiveFileLookup=True
            )
            checksums.append(
                checksum(
                    files_df.drop("content").coalesce(
                        self.spark.sparkContext.defaultParallelism
                    )
                )
            )
        return hashlib.sha256(repr(checksums).encode()).hexdigest()[:16]

    def _stored_columns(self, name: str) -> list[str]:
        if isinstance(self._origins[name], DataFrame):
            return self._origins[name].columns
        return self.spark.read.parquet(self._path(name)).columns

    def _path(self, name: str) -> str:
        return files.join(self._origins[name], f"{name}.parquet")


def folder_source(spark: SparkSession, folder: files.Location) -> dict[str, DataFrame]:
    """Load the input tables found in ``folder``, so they can be combined with tables from other sources."""
    tables = Tables(spark, folder)
    table_names = [
        name
        for name in SCHEMAS
        if files.exists(spark, files.join(folder, f"{name}.parquet"))
    ]
    tables.require(*table_names)
    return {name: tables.read(name) for name in table_names}


def checksum(df: DataFrame) -> int:
    """Return an order-independent 64-bit checksum of the rows in ``df``, including duplicates."""
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    (total,) = df.agg(F.sum(row_hash.cast("decimal(38,0)"))).first()
    return int(total or 0) % 2**64


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    return df.select(
        *(
            F.col(field.name).cast(field.dataType).alias(field.name)
            for field in SCHEMAS[name]
        )
    )
