"""File system helpers for jobs. They use the Hadoop FileSystem API, so any path Spark supports works."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def join(folder: str, *parts: str) -> str:
    """Join path ``parts`` onto ``folder``, which may be a URI."""
    return posixpath.join(str(folder), *parts)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with its scheme and authority, so it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a ``_SUCCESS`` marker."""
    return exists(spark, join(folder, SUCCESS_MARKER))


def mark_write_complete(spark: SparkSession, folder: str) -> None:
    """Create the ``_SUCCESS`` marker in ``folder``, unless Spark's writer already has."""
    fs, marker_path = _get_fs_and_path(spark, join(folder, SUCCESS_MARKER))
    fs.createNewFile(marker_path)


def list_completed_partitions(
    spark: SparkSession, folder: str, partition_column: str
) -> list[int]:
    """Return the sorted integer values n of the ``<partition_column>=n`` partitions with a ``_SUCCESS`` marker."""
    fs, pattern = _get_fs_and_path(
        spark, join(folder, f"{partition_column}=*", SUCCESS_MARKER)
    )
    markers = fs.globStatus(pattern) or []
    return sorted(
        int(marker.getPath().getParent().getName().partition("=")[2])
        for marker in markers
    )


def move_into(spark: SparkSession, path: str, folder: str) -> None:
    """Move ``path`` into ``folder`` under the same name."""
    fs, source = _get_fs_and_path(spark, path)
    _, target = _get_fs_and_path(spark, join(folder, source.getName()))
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"Could not move {path} into {folder}")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder``, which must not already exist, and mark it for deletion when the application exits."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Create ``folder``, which must not already exist, and delete it when the context exits."""
    make_temporary_folder(spark, folder)
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
