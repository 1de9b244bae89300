"""Intermediate tables in the folder that the session names in ``spark.checkpoint.dir``.

A written table survives the loss of executors, cuts the lineage of an iterative job, and tells the
planner its true size.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from emberline.session import is_local, setting
from emberline.sources import files

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[list[str]] = ContextVar("scratch_scope")
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return files.join(_scratch_root(spark), f"{prefix}-{uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads from it."""
    return _write(rows, _scope.get([]))


def release(*dfs: DataFrame) -> None:
    """Delete tables returned by :func:`materialize` that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if df in _materialized_paths:
            files.discard(df.sparkSession, _materialized_paths.pop(df))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized inside the block on exit.

    Results that depend on them must be saved before then. Yields a function like
    :func:`materialize` whose tables belong to the enclosing scope and so outlive the block.
    """
    outer_paths = _scope.get([])
    paths: list[str] = []
    token = _scope.set(paths)
    try:
        yield lambda rows: _write(rows, outer_paths)
    finally:
        _scope.reset(token)
        for path in paths:
            files.discard(spark, path)


def _write(rows: DataFrame, scope_paths: list[str]) -> DataFrame:
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    # The shuffle files are not needed once the table is written, so clean them up to free executor disk space.
    with setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        files.write_new(rows.write.format("parquet"), path)
    scope_paths.append(path)
    materialized_df = (
        spark.read.schema(rows.schema).options(**files.STRICT_READ).parquet(path)
    )
    _materialized_paths[materialized_df] = path
    return materialized_df


def _scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return files.join(checkpoint_dir, f"emberline-{context.applicationId}")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{_local_temp_dir().name}"


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local mode, which is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="emberline-", ignore_cleanup_errors=True)
