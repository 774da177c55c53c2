"""File listing and versioning helpers built on the Hadoop FileSystem API, so they support any path Spark can read.

Outputs are never overwritten. Each write goes to a new ``<output>/version=<n>`` directory and readers use the latest
committed version, so a failed write leaves the last good version in place.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession

# Spark writes this marker last, after all part files have been committed.
SUCCESS_MARKER = "_SUCCESS"
VERSION_PREFIX = "version="


class FileStatus(NamedTuple):
    path: str
    name: str
    is_folder: bool
    modified_ms: int


def get_file_status(spark: SparkSession, path: str) -> FileStatus | None:
    """Return the status of ``path``, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        _to_file_status(fs.getFileStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else None
    )


def list_folder(spark: SparkSession, directory: str) -> list[FileStatus]:
    """List a directory's entries sorted by name. Return an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        map(_to_file_status, fs.listStatus(hadoop_path)), key=lambda entry: entry.name
    )


def get_commit_time(spark: SparkSession, output_path: str) -> int | None:
    """Return the commit time of the latest committed version in epoch milliseconds, or None if there is none."""
    version_path = find_latest_version(spark, output_path)
    return (
        version_path
        and get_file_status(spark, f"{version_path}/{SUCCESS_MARKER}").modified_ms
    )


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` itself contains a ``_SUCCESS`` marker."""
    return get_file_status(spark, f"{directory}/{SUCCESS_MARKER}") is not None


def list_versions(spark: SparkSession, output_path: str) -> list[FileStatus]:
    """List all versions of an output, including uncommitted ones, oldest first."""
    return [
        entry
        for entry in list_folder(spark, output_path)
        if entry.name.startswith(VERSION_PREFIX)
    ]


def next_version_path(spark: SparkSession, output_path: str) -> str:
    """Return the path of the next unused version. Assumes the output has no concurrent writers."""
    max_version = max(
        (
            int(version.name.removeprefix(VERSION_PREFIX))
            for version in list_versions(spark, output_path)
        ),
        default=0,
    )
    return f"{output_path}/{VERSION_PREFIX}{max_version + 1:08d}"


def find_latest_version(spark: SparkSession, output_path: str) -> str | None:
    """Return the path of the latest committed version, or None if nothing is committed.

    Falls back to ``output_path`` itself if another writer committed it without versioning.
    """
    candidates = [
        *(version.path for version in reversed(list_versions(spark, output_path))),
        output_path,
    ]
    return next((path for path in candidates if is_committed(spark, path)), None)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _to_file_status(status) -> FileStatus:
    path = status.getPath().toString()
    return FileStatus(
        path,
        path.rsplit("/", 1)[-1],
        status.isDirectory(),
        status.getModificationTime(),
    )
