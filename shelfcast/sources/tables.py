"""Read and write the tables in a data directory, validating inputs against their schemas.

Each table is a Parquet file or directory named ``<table>.parquet``. Readers do not deduplicate rows.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schema
from shelfcast.errors import MissingInputError
from shelfcast.functions.missing import replace_nan_with_null
from shelfcast.session import NANOSECONDS_SETTING
from shelfcast.sources import files

SUFFIX = ".parquet"
NANOSECONDS_PER_DAY = 86_400 * 10**9


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}{SUFFIX}"


def panel_path(data_dir: str) -> str:
    return table_path(data_dir, "demand_panel")


def scan(
    spark: SparkSession, path: str, expected_schema: schema.ColumnTypes
) -> DataFrame:
    """Read a required Parquet table and validate it against ``expected_schema``."""
    return schema.conform(read_parquet(spark, path), expected_schema, path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory, using the latest committed version if the table is versioned."""
    resolved_path = (
        files.find_latest_version(spark, path)
        if files.list_versions(spark, path)
        else files.get_file_status(spark, path) and path
    )
    if resolved_path is None:
        raise MissingInputError(f"there is no table at {path}")
    df = spark.read.parquet(resolved_path)
    # pandas stores dates as nanosecond timestamps, which the CLI's Spark session reads as bigint.
    if ("dt", "bigint") in df.dtypes and spark.conf.get(NANOSECONDS_SETTING) == "true":
        return df.withColumn(
            "dt", F.expr(f"date_from_unix_date(int(dt DIV {NANOSECONDS_PER_DAY}))")
        )
    return df


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read daily sales by store and product."""
    return replace_nan_with_null(scan(spark, panel_path(data_dir), schema.PANEL))


def read_panel_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw daily store feed without cleaning it, so rejected rows can be quarantined unchanged."""
    return scan(spark, table_path(data_dir, "panel_feed"), schema.PANEL_FEED)


def read_raw_rows(spark: SparkSession, source: str) -> DataFrame:
    """Read the feed from a data directory, or a single ``*.parquet`` panel export without delivery IDs."""
    return (
        read_exports(spark, source)
        if source.rstrip("/").endswith(SUFFIX)
        else read_panel_feed(spark, source)
    )


def read_exports(spark: SparkSession, source: str) -> DataFrame:
    """Read one ``*.parquet`` panel export, or all exports in a directory, with ``dt`` as a string for validation.

    Exports are unioned by column name. Each may store ``dt`` as a date, ``timestamp_ntz`` or string.
    """
    paths = [source]
    if not source.rstrip("/").endswith(SUFFIX):
        paths = [
            entry.path
            for entry in files.list_folder(spark, source)
            if entry.name.endswith(SUFFIX)
        ]
    if not paths:
        raise MissingInputError(f"there is no *{SUFFIX} export in {source}")

    def read_export(path: str) -> DataFrame:
        df = read_parquet(spark, path)
        if dict(df.dtypes).get("dt") in ("date", "timestamp_ntz"):
            df = df.withColumn("dt", F.col("dt").cast("date").cast("string"))
        return schema.conform(df, schema.RAW_PANEL, path)

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(read_export, paths),
    )


def read_additive_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published additive models, one row per store and model version."""
    return _read(spark, data_dir, "additive_models", schema.ADDITIVE_MODELS)


def read_hourly_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read point-of-sale readings by series and hour."""
    return _read(spark, data_dir, "hourly_feed", schema.HOURLY_FEED)


def read_issued_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the item-level forecasts published by each model run."""
    return _read(spark, data_dir, "issued_forecasts", schema.ISSUED_FORECASTS)


def read_planned_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read planned prices, promotions, holidays and weather forecasts."""
    return _read(spark, data_dir, "planned_regressors", schema.PLANNED_REGRESSORS)


def read_backtest_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read actual and predicted daily totals from previous backtests."""
    return _read(spark, data_dir, "backtest_log", schema.BACKTEST_LOG)


def read_report_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw text of CSV backtest reports, one row per file version."""
    return scan(spark, table_path(data_dir, "report_files"), schema.REPORT_FILES)


def write_table(df: DataFrame, data_dir: str, table_name: str) -> DataFrame:
    """Write ``df`` as a new version of the table under ``data_dir`` and read it back."""
    path = files.next_version_path(df.sparkSession, table_path(data_dir, table_name))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_new_rows(df: DataFrame, path: str, key: str) -> None:
    """Append one row per ``key`` value not already in the table at ``path``, so reruns are idempotent."""
    spark = df.sparkSession
    df = df.dropDuplicates([key])
    if files.get_file_status(spark, path):
        df = df.join(spark.read.schema(df.schema).parquet(path), key, "left_anti")
    df.write.parquet(path, mode="append")


def write_by_day(df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``dt``, overwriting only the partitions present in ``df``."""
    writer = df.hint("rebalance", "dt").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy="dt")


def _read(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    expected_schema: schema.ColumnTypes,
) -> DataFrame:
    return replace_nan_with_null(
        scan(spark, table_path(data_dir, table_name), expected_schema)
    )
