"""Store a table as a directory of numbered versions, of which only committed ones are visible.

Each write goes to a new subdirectory ``NUMBER.LABEL``, so a failed write leaves earlier versions
intact. A version whose label starts with ``batch-`` is a delta on top of earlier versions; any other
supersedes them. A version whose label starts with ``joint-`` is part of a multi-table transaction and is
visible only once the commit marker ``../_published/LABEL`` exists. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrameWriter, SparkSession

from emberline.sources import files

BATCH_PREFIX = "batch-"
TRANSACTION_PREFIX = "joint-"

_NAME_PATTERN = r"[A-Za-z0-9][A-Za-z0-9_-]*"


class Version(NamedTuple):
    number: int
    label: str
    path: str


def validate_name(name: str) -> str:
    """Return ``name`` if it is a safe directory name, otherwise raise ``ValueError``."""
    if not re.fullmatch(_NAME_PATTERN, name):
        raise ValueError(
            f"{name!r} must start with a letter or digit and hold only those, '_' and '-'"
        )
    return name


def add_version(
    spark: SparkSession, path: files.Location, writer: DataFrameWriter, label: str
) -> Version:
    """Write the next version of the table at ``path`` using ``writer``."""
    number = 1 + max(
        (version.number for version in _list_versions(spark, path)), default=0
    )
    version = Version(
        number, label, files.join(path, f"{number:06d}.{validate_name(label)}")
    )
    files.write_new(writer, version.path)
    return version


def commit_transaction(spark: SparkSession, folder: files.Location, label: str) -> None:
    """Atomically commit the versions written under ``label`` across all tables in ``folder``."""
    files.mark(spark, files.join(folder, "_published", label))


def list_live_versions(spark: SparkSession, path: files.Location) -> list[Version]:
    """Return the committed versions that make up the table's current state, oldest first."""
    live_versions: list[Version] = []
    for version in reversed(_list_versions(spark, path)):
        if files.is_write_complete(spark, version.path) and _is_committed(
            spark, path, version
        ):
            live_versions.insert(0, version)
            if not version.label.startswith(BATCH_PREFIX):
                break
    return live_versions


def iter_superseded_versions(
    spark: SparkSession, path: files.Location
) -> Iterator[Version]:
    """Yield the superseded versions of the table at ``path``, or recursively of all tables under it."""
    versions = _list_versions(spark, path)
    min_live_number = min(
        (version.number for version in list_live_versions(spark, path)), default=0
    )
    yield from (version for version in versions if version.number < min_live_number)
    if not versions:
        for name in files.list_subfolders(spark, path):
            yield from iter_superseded_versions(spark, files.join(path, name))


def _is_committed(spark: SparkSession, path: files.Location, version: Version) -> bool:
    marker_path = files.join(path, "..", "_published", version.label)
    return not version.label.startswith(TRANSACTION_PREFIX) or files.exists(
        spark, marker_path
    )


def _list_versions(spark: SparkSession, path: files.Location) -> list[Version]:
    matches = (
        re.fullmatch(rf"([0-9]{{6,}})\.({_NAME_PATTERN})", name)
        for name in files.list_subfolders(spark, path)
    )
    return sorted(
        Version(int(match[1]), match[2], files.join(path, match[0]))
        for match in matches
        if match
    )
