"""Read and write the CSV reports consumed by dashboards and spreadsheets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import MissingInputError
from shelfcast.schema import REPORT_FILES, ColumnTypes, to_ddl
from shelfcast.sources import files

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Report:
    """A named, versioned CSV report.

    Each version is a directory of part files with headers. Read in filename order, the rows are sorted by ``order``.
    """

    name: str
    layout: ColumnTypes
    order: tuple[str, ...]

    @classmethod
    def like(cls, df: DataFrame, name: str, *order: str) -> Report:
        """Create a report definition with the schema of ``df``."""
        return cls(name, dict(df.dtypes), order)

    def path(self, report_dir: str) -> str:
        return f"{report_dir}/{self.name}"

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the report schema, filling missing columns with nulls."""
        columns = {
            name: F.col(name) if name in df.columns else F.lit(None)
            for name in self.layout
        }
        return df.select(
            *(
                columns[name].cast(data_type).alias(name)
                for name, data_type in self.layout.items()
            )
        )

    def write(self, df: DataFrame, report_dir: str) -> DataFrame:
        """Write a new version under ``report_dir`` and read it back. Nulls are written as empty fields."""
        version_path = files.next_version_path(df.sparkSession, self.path(report_dir))
        self.conform(df).orderBy(*self.order).write.options(**_CSV_OPTIONS).csv(
            version_path
        )
        return self.read(df.sparkSession, report_dir)

    def read(self, spark: SparkSession, report_dir: str) -> DataFrame:
        """Read the latest committed version. Its header must match the report schema."""
        version_path = files.find_latest_version(spark, self.path(report_dir))
        if version_path is None:
            raise MissingInputError(
                f"the report {self.name} is absent from {report_dir} or was not finished"
            )
        # Use a nullValue that never occurs, so quoted empty fields stay empty strings and only unquoted ones are null.
        reader = spark.read.schema(to_ddl(self.layout)).options(
            **_CSV_OPTIONS, nullValue="\0"
        )
        return reader.csv(
            version_path, multiLine=True, enforceSchema=False, mode="FAILFAST"
        )

    def exists(self, spark: SparkSession, report_dir: str) -> bool:
        return files.find_latest_version(spark, self.path(report_dir)) is not None


def write_report(df: DataFrame, report_dir: str, name: str, *order: str) -> DataFrame:
    """Write ``df`` as a report with its own schema and read it back. Use for outputs that no other job reads."""
    return Report.like(df, name, *order).write(df, report_dir)


def write_preview(
    df: DataFrame, report_dir: str, *keys: str, size: int = 10
) -> DataFrame:
    """Write a ``preview`` report with one row for each of the first ``size`` keys. Arrays are serialized as JSON.

    The keys are selected first to avoid shuffling every full row just to deduplicate.
    """
    preview_keys_df = df.select(*keys).distinct().orderBy(*keys).limit(size)
    preview_df = df.join(
        F.broadcast(preview_keys_df), list(keys), "left_semi"
    ).dropDuplicates(list(keys))
    json_columns = {
        name: F.to_json(name)
        for name, data_type in df.dtypes
        if data_type.startswith("array")
    }
    return write_report(
        preview_df.withColumns(json_columns), report_dir, "preview", *keys
    )


def read_csv_bodies(spark: SparkSession, report_dir: str) -> DataFrame:
    """Recursively read each ``*.csv`` file as one row of raw text. Return no rows if ``report_dir`` does not exist."""
    if files.get_file_status(spark, report_dir) is None:
        return spark.createDataFrame([], to_ddl(REPORT_FILES))
    files_df = spark.read.load(
        report_dir,
        "binaryFile",
        pathGlobFilter="*.csv",
        recursiveFileLookup=True,
        ignoreMissingFiles=True,
    )
    return files_df.select(
        F.xxhash64("path").alias("file_id"),
        F.col("path").alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string").alias("body"),
    )
