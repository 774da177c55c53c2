"""Helpers for adding result columns to a caller's DataFrame without column name collisions."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Broadcasting this many ids or hashes takes about 64 MB per executor.
MAX_BROADCAST_KEYS = 1_000_000


def unused_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not exist in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def add_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns, replacing columns with the same names.

    The struct is evaluated once per row: a generator stops Spark from inlining it into downstream filters.
    """
    name = unused_column_name(df, "result")
    df = df.withColumn(name, F.explode_outer(F.array(struct_col)))
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit(""))


def row_key() -> Column:
    """Build a join key that distinguishes documents with null or duplicate ids. Equal keys imply equal results."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def join_row_results(
    docs: DataFrame, results_df: DataFrame, build_struct: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``results_df`` (a :func:`row_key` and a value) and add the fields of ``build_struct(value)``."""
    key_col = unused_column_name(docs, "key")
    value_col = unused_column_name(docs, "value")
    joined_df = docs.join(
        results_df.toDF(key_col, value_col), row_key() == F.col(key_col), "left"
    )
    return add_struct_fields(joined_df, build_struct(F.col(value_col))).drop(
        key_col, value_col
    )
