"""A versioned, day-partitioned Parquet table that batch jobs update incrementally."""

from __future__ import annotations

import datetime
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.errors import MissingInputError
from shelfcast.sources import files


class DayTable:
    """A table stored as ``<path>/version=<n>/dt=<day>``, with each partition read from its latest committed version.

    An update writes only the affected partitions as a new version and never modifies existing files. Its cost therefore
    scales with the update rather than the table, and an interrupted write leaves the table unchanged. Concurrent
    writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether the table has any committed partitions."""
        return bool(self._day_folders())

    def read(self, days: Collection[datetime.date] | None = None) -> DataFrame:
        """Read the current rows for ``days``, or for all days if ``days`` is None."""
        partition_paths = self._day_folders()
        if self._schema is None:
            if not partition_paths:
                raise MissingInputError(f"there is no finished table at {self.path}")
            self._schema = (
                self._reader()
                .parquet(next(iter(partition_paths.values())))
                .drop("version")
                .schema
            )
        selected_days = (
            partition_paths.keys()
            if days is None
            else partition_paths.keys() & {day.isoformat() for day in days}
        )
        if not selected_days:
            return self.spark.createDataFrame([], self._schema)
        df = (
            self._reader()
            .schema(self._schema)
            .parquet(*(partition_paths[day] for day in sorted(selected_days)))
        )
        return df.select(*self._schema.names)

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the day partitions present in ``df`` by writing them as a new version."""
        df.hint("rebalance", "dt").write.parquet(
            files.next_version_path(self.spark, self.path), partitionBy="dt"
        )
        self._schema = df.schema.toNullable()

    def _reader(self):
        return self.spark.read.option("basePath", self.path)

    def _day_folders(self) -> dict[str, str]:
        return {
            partition.name.removeprefix("dt="): partition.path
            for version in files.list_versions(self.spark, self.path)
            if files.is_committed(self.spark, version.path)
            for partition in files.list_folder(self.spark, version.path)
            if partition.name.startswith("dt=")
        }
