"""A directory of named, versioned result tables, analogous to the sheets of a workbook."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emberline.sources import files
from emberline.sources.csv_files import csv_reader, csv_writer, serialize_nested_columns
from emberline.sources.scratch import new_scratch_path
from emberline.sources.versions import (
    TRANSACTION_PREFIX,
    Version,
    add_version,
    validate_name,
    list_live_versions,
    commit_transaction,
)


class ReportFolder:
    """Named tables under one path, each of which can be created or overwritten independently.

    A table resolves to the latest committed version in ``PATH/NAME``, so readers see the old data
    until the new write completes. Version names include ``run_label``. If ``path`` is omitted, a new
    scratch directory is used.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: files.Location | None = None,
        run_label: str = "run",
    ) -> None:
        self.spark = spark
        self.path = path or new_scratch_path(spark, "reports")
        self.run_label = run_label

    def save(self, name: str, df: DataFrame, file_format: str = "parquet") -> DataFrame:
        """Create or overwrite a table, preserving the row order of ``df``, and return the saved data.

        The previous version is deleted if this process wrote it. Versions from earlier runs are never
        read again and are left to the owner's retention policy.
        """
        previous_versions = list_live_versions(self.spark, self._table_path(name))
        saved_df = self._write(name, df, file_format, self.run_label)
        self._discard(previous_versions)
        return saved_df

    @contextmanager
    def together(self) -> Iterator[Callable[[str, DataFrame], DataFrame]]:
        """Open a transaction, yielding a function like :meth:`save` whose writes commit atomically on exit.

        If the block raises, nothing is committed.
        """
        label = f"{TRANSACTION_PREFIX}{uuid4().hex[:8]}-{self.run_label}"
        previous_versions = []

        def stage_table(name: str, df: DataFrame) -> DataFrame:
            previous_versions.extend(
                list_live_versions(self.spark, self._table_path(name))
            )
            return self._write(name, df, "parquet", label)

        yield stage_table
        commit_transaction(self.spark, self.path, label)
        self._discard(previous_versions)

    def has_own(self, name: str) -> bool:
        """Return whether the current version of a table was saved under this ``run_label``."""
        version = self.current(name)
        return version is not None and f"-{version.label}".endswith(
            f"-{self.run_label}"
        )

    def read(
        self, name: str, file_format: str = "parquet", schema: StructType | None = None
    ) -> DataFrame:
        """Read the current version of a table. CSV columns are read as strings unless ``schema`` is given."""
        version = self.current(name)
        if version is None:
            raise FileNotFoundError(f"{self.path} has no finished table {name!r}")
        return self._load(version, file_format, schema)

    def read_in_order(self, name: str) -> DataFrame:
        """Read a Parquet table in its saved row order; a plain read scans the largest file first."""
        return self.read(name).orderBy("_metadata.file_name", "_metadata.row_index")

    def current(self, name: str) -> Version | None:
        """Return the latest committed version of a table, if any. External tools should read from its ``path``."""
        return max(list_live_versions(self.spark, self._table_path(name)), default=None)

    def table_names(self) -> list[str]:
        """Return the sorted names of the tables that have a committed version."""
        names = files.list_subfolders(self.spark, self.path)
        return [
            name
            for name in names
            if list_live_versions(self.spark, files.join(self.path, name))
        ]

    def _write(
        self, name: str, df: DataFrame, file_format: str, label: str
    ) -> DataFrame:
        if file_format == "csv":
            df = serialize_nested_columns(df)
            writer = csv_writer(df)
        else:
            writer = df.write.format(file_format)
        return self._load(
            add_version(self.spark, self._table_path(name), writer, label),
            file_format,
            df.schema,
        )

    def _load(
        self, version: Version, file_format: str, schema: StructType | None
    ) -> DataFrame:
        reader = (
            csv_reader(self.spark)
            if file_format == "csv"
            else self.spark.read.format(file_format)
        )
        return reader.load(version.path, schema=schema, **files.STRICT_READ)

    def _discard(self, versions: list[Version]) -> None:
        for version in versions:
            files.discard(self.spark, version.path)

    def _table_path(self, name: str) -> str:
        return files.join(self.path, validate_name(name))
