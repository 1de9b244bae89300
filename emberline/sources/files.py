"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import os
from contextlib import closing

from pyspark.sql import DataFrameWriter, SparkSession

Location = str | os.PathLike

# Fail on corrupt or missing files instead of silently dropping data, regardless of the session config.
STRICT_READ = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}

_written_paths: set[str] = set()


def join(parent: Location, *names: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([os.fspath(parent).rstrip("/"), *names])


def exists(spark: SparkSession, path: Location) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: Location) -> bool:
    """Return whether ``path`` is a regular file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_subfolders(spark: SparkSession, path: Location) -> list[str]:
    """Return the sorted subdirectory names of ``path``, or an empty list if it does not exist."""
    file_system, folder = _resolve_hadoop_path(spark, path)
    if not file_system.exists(folder):
        return []
    return sorted(
        entry.getPath().getName()
        for entry in file_system.listStatus(folder)
        if entry.isDirectory()
    )


def write_new(writer: DataFrameWriter, path: str) -> None:
    """Write to a new directory and add a ``_SUCCESS`` marker on completion. Fails if ``path`` exists."""
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").mode(
        "errorifexists"
    ).save(path)
    _written_paths.add(path)


def mark(spark: SparkSession, path: str) -> None:
    """Atomically create an empty marker directory at ``path``."""
    file_system, folder = _resolve_hadoop_path(spark, path)
    if not file_system.mkdirs(folder):
        raise OSError(f"cannot create {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fails if ``path`` exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a ``_SUCCESS`` marker."""
    return exists(spark, join(path, "_SUCCESS"))


def discard(spark: SparkSession, path: str) -> None:
    """Delete a directory created by :func:`write_new` in this process. No-op for any other path."""
    if path in _written_paths:
        file_system, folder = _resolve_hadoop_path(spark, path)
        file_system.delete(folder, True)
        _written_paths.discard(path)


def _resolve_hadoop_path(spark: SparkSession, path: Location):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(os.fspath(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
