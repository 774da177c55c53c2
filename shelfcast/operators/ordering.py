"""Global row numbers and cumulative counts without moving the table to a single partition.

Rows are sorted into range partitions, and each partition is offset by the total size of the preceding ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import checkpoint

RANGE_COLUMN = "_range"


def sort_into_range_partitions(
    df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Sort ``df``, adding the partition id as ``_range`` and an id that is consecutive per partition as ``_row``.

    Spark samples the data to choose range boundaries, so the result is checkpointed: all consumers must see the same
    partitions, even after executor loss.
    """
    id_cols = {
        RANGE_COLUMN: F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return checkpoint(df.orderBy(*order).withColumns(id_cols))


def range_partition_offset(size_col: str, within: Sequence[str] = ()) -> Column:
    """Sum ``size_col`` over the group's preceding range partitions. Expects one row per group and partition."""
    return F.sum(size_col).over(
        Window.partitionBy(*within).orderBy(RANGE_COLUMN)
    ) - F.col(size_col)


def with_row_number(
    df: DataFrame,
    output_col: str,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number by ``order``, which must have no ties.

    Numbering restarts in each ``within`` group. Groups can be arbitrarily large, but their keys must not be null.
    """
    sorted_df = sort_into_range_partitions(df, [*within, *order])
    sizes = sorted_df.groupBy(*within, RANGE_COLUMN).agg(
        F.count("*").alias("size"), F.min("_row").alias("first")
    )
    offsets = sizes.select(
        *within,
        RANGE_COLUMN,
        (range_partition_offset("size", within) - F.col("first")).alias("_shift"),
    )
    # Without groups there is one offset per partition regardless of table size, so broadcasting is safe.
    joined = sorted_df.join(
        offsets if within else F.broadcast(offsets), [*within, RANGE_COLUMN]
    )
    return joined.select(
        *df.columns, (F.col("_row") + F.col("_shift") + 1).alias(output_col)
    )


def rank_by(*order: Column | str, within: Sequence[str] = ()) -> Column:
    """Return a 1-based rank. Intended for small tables, such as models or features, and for top-N queries."""
    return F.row_number().over(Window.partitionBy(*within).orderBy(*order))
