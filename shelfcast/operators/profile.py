"""Data profiles: missing values, distributions and the coverage of each series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shelfcast.functions.missing import add_placeholder_rows
from shelfcast.operators.ordering import (
    RANGE_COLUMN,
    rank_by,
    range_partition_offset,
    sort_into_range_partitions,
)
from shelfcast.operators.panel import (
    days_before_max_date,
    date_ordered_window,
    deduplicate_daily_rows,
)
from shelfcast.schema import KEY, SERIES_KEY, TARGET

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's data type and its non-null and null counts, ranked by descending null count."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count(name).alias("n_present"),
            (F.count("*") - F.count(name)).alias("n_missing"),
        )
        for name, data_type in df.dtypes
    ]
    profile = df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )
    return profile.withColumn(
        "rank", rank_by(F.desc("n_missing"), "column_name")
    ).withColumn("in_top_10", F.col("rank") <= 10)


def describe_numeric(df: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact interpolated quartiles per numeric column.

    Spark's exact percentile buffers a column's values in one task. Instead, distinct values are counted and sorted
    across the cluster, and the quartiles are derived from their cumulative counts. The table is scanned once.
    """
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    unpivoted = df.select(
        *(F.col(name).cast("double") for name in numeric_cols)
    ).unpivot([], numeric_cols, "column_name", "value")
    value_counts = (
        unpivoted.dropna()
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("times"))
    )
    sorted_df = sort_into_range_partitions(value_counts, ["column_name", "value"])

    value = F.col("value")
    freq = F.col("times")
    column_window = Window.partitionBy("column_name")
    partition_stats = sorted_df.groupBy("column_name", RANGE_COLUMN).agg(
        F.sum(freq).alias("size"), F.sum(value * freq).alias("sum")
    )
    partition_stats = partition_stats.select(
        "column_name",
        RANGE_COLUMN,
        range_partition_offset("size", ["column_name"]).alias("earlier"),
        F.sum("size").over(column_window).alias("n"),
        (F.sum("sum").over(column_window) / F.sum("size").over(column_window)).alias(
            "mean"
        ),
    )
    partition_window = Window.partitionBy("column_name", RANGE_COLUMN).orderBy("value")
    cumulative_counts = sorted_df.join(
        partition_stats, ["column_name", RANGE_COLUMN]
    ).withColumn("up_to", F.col("earlier") + F.sum(freq).over(partition_window))

    sum_squared_deviations = F.sum(freq * F.pow(value - F.col("mean"), 2))
    return (
        add_placeholder_rows(cumulative_counts, "column_name", numeric_cols)
        .groupBy("column_name")
        .agg(
            F.coalesce(F.sum(freq), F.lit(0)).alias("n"),
            F.max("mean").alias("mean"),
            F.sqrt(F.try_divide(sum_squared_deviations, F.sum(freq) - 1)).alias("std"),
            F.min(value).alias("min_value"),
            *(
                _interpolate_quantile(quantile).alias(name)
                for name, quantile in QUARTILES.items()
            ),
            F.max(value).alias("max_value"),
        )
    )


def approximate_quartiles(
    panel: DataFrame, by: Sequence[str], accuracy: int = 1000
) -> DataFrame:
    """Estimate item sales quartiles with a mergeable sketch; relative rank error is at most ``1 / accuracy``."""
    sales = deduplicate_daily_rows(panel.filter(F.col(TARGET).isNotNull()))
    quartiles = F.percentile_approx(TARGET, list(QUARTILES.values()), accuracy)
    return sales.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.min(TARGET).alias("min_value"),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max(TARGET).alias("max_value"),
    )


def series_coverage(panel: DataFrame) -> DataFrame:
    """Report each series' size and date range, and the duplicates, gaps and staleness that distort its features."""
    daily = panel.groupBy(*KEY).agg(
        F.count("*").alias("copies"), (F.count(TARGET) == 0).alias("unlabelled")
    )
    gap = F.coalesce(
        F.datediff("dt", F.lag("dt").over(date_ordered_window(SERIES_KEY))) - 1,
        F.lit(0),
    )
    coverage = (
        daily.withColumn("gap", gap)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count("*").alias("n_days"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            F.sum("gap").alias("absent_days"),
            F.max("gap").alias("longest_gap"),
            F.count_if("unlabelled").alias("null_sale_days"),
        )
    )
    stale_days = F.datediff(days_before_max_date(panel, 0), "last_dt").alias(
        "stale_days"
    )
    return coverage.select(*coverage.columns[:-1], stale_days, "null_sale_days")


def _interpolate_quantile(quantile: float) -> Column:
    position = quantile * (F.col("n") - 1)
    low, high = (
        F.min(F.when(F.col("up_to") > round_fn(position), F.col("value")))
        for round_fn in (F.floor, F.ceil)
    )
    return low + (high - low) * F.max(position - F.floor(position))
