"""Read and write the Parquet snapshots of the sales panel that jobs use as input."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import MissingInputError
from shelfcast.functions.missing import replace_nan_with_null
from shelfcast.operators.feed import VERSION_ORDER, latest_deliveries
from shelfcast.schema import PANEL
from shelfcast.sources import files
from shelfcast.sources.tables import SUFFIX, scan, write_table

PREFIX = "train_sample_"


@dataclass(frozen=True, order=True)
class Snapshot:
    """A committed snapshot. Snapshots sort by modification time, then by name."""

    modified_ms: int
    name: str
    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the snapshot as a panel. If it has delivery metadata, keep the latest delivery per series and date."""
        df = replace_nan_with_null(scan(spark, self.path, PANEL))
        return latest_deliveries(df) if set(VERSION_ORDER) <= set(df.columns) else df


def write_snapshot(df: DataFrame, snapshot_dir: str, label: int | str) -> DataFrame:
    """Write ``df`` as a new version of the snapshot identified by ``label`` and read it back."""
    return write_table(df, snapshot_dir, f"{PREFIX}{label}")


def find_snapshot(spark: SparkSession, source: str) -> Snapshot:
    """Return the latest committed snapshot in the ``source`` directory, or ``source`` if it ends in ``.parquet``.

    Snapshot directories are dated by their ``_SUCCESS`` marker, so an interrupted write is never read.
    """
    pinned = source.rstrip("/").endswith(SUFFIX) and files.get_file_status(
        spark, source
    )
    # Other tools write Parquet directories without a _SUCCESS marker, so only this library's outputs require one.
    if (
        pinned
        and not pinned.name.startswith(PREFIX)
        and not files.list_versions(spark, source)
    ):
        return Snapshot(
            pinned.modified_ms, pinned.name.removesuffix(SUFFIX), pinned.path
        )
    candidates = (
        [pinned]
        if pinned
        else [
            entry
            for entry in files.list_folder(spark, source)
            if entry.name.startswith(PREFIX)
        ]
    )
    snapshots = [
        snapshot
        for entry in candidates
        if (snapshot := _get_committed_snapshot(spark, entry))
    ]
    if not snapshots:
        raise MissingInputError(
            f"there is no finished {PREFIX}* snapshot in {source}; run the load job first"
        )
    return max(snapshots)


def read_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Read the panel from the snapshot selected by :func:`find_snapshot`."""
    return find_snapshot(spark, source).read(spark)


def _get_committed_snapshot(
    spark: SparkSession, status: files.FileStatus
) -> Snapshot | None:
    name = status.name.removesuffix(SUFFIX)
    if not status.is_folder:
        return (
            Snapshot(status.modified_ms, name, status.path)
            if status.name.endswith(SUFFIX)
            else None
        )
    version_path = files.find_latest_version(spark, status.path)
    return version_path and Snapshot(
        files.get_commit_time(spark, version_path), name, version_path
    )
