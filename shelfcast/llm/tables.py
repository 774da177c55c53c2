"""Readers that load the corpus tables from a data folder and validate their required columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import MissingInputError, SchemaError
from shelfcast.sources import files
from shelfcast.sources.tables import table_path


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the training documents."""
    return _read_table(spark, folder, "documents", "doc_id", "text")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the toxicity labels, which cover a subset of the documents."""
    return _read_table(spark, folder, "labels", "doc_id", "toxic")


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training."""
    return _read_table(spark, folder, "benchmark", "item_id", "text")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the crawled web pages."""
    return _read_table(spark, folder, "pages", "page_id", "url")


def _read_table(
    spark: SparkSession, folder: str, table: str, *required_columns: str
) -> DataFrame:
    path = table_path(folder, table)
    if files.get_file_status(spark, path) is None:
        raise MissingInputError(f"there is no table at {path}")
    df = spark.read.parquet(path)
    if missing_columns := [name for name in required_columns if name not in df.columns]:
        raise SchemaError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return df
