"""Core sales panel operations: deduplication, date filters, daily totals and calendar gap filling."""

from __future__ import annotations

import datetime
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_literal
from shelfcast.functions.missing import total
from shelfcast.schema import HOLDOUT_DAYS, KEY, REGRESSORS, TARGET
from shelfcast.session import broadcast_if_small

MAX_BROADCAST_HASHES = 2_000_000

# Dates skipped by the Gregorian cutover. Spark rebases them in filters pushed down to Parquet, so they fail to match.
_GREGORIAN_CUTOVER_GAP = frozenset(datetime.date(1582, 10, day) for day in range(5, 15))


def deduplicate_daily_rows(panel: DataFrame) -> DataFrame:
    """Deduplicate by store, product and day.

    Partial aggregation drops duplicates before the shuffle, so heavily duplicated keys cause no skew. Each series is
    left with at most one row per date, which bounds the partition size of per-series windows.
    """
    return panel.dropDuplicates(list(KEY))


def deduplicate_wide_daily_rows(
    panel: DataFrame, keys: Sequence[str] = KEY
) -> DataFrame:
    """Like :func:`deduplicate_daily_rows`, for rows with hourly arrays, which an aggregate would unpack element-wise.

    Only rows with duplicate keys are sorted. Spark applies the one-row window group limit before the shuffle,
    so no task receives all duplicates of a row here either. ``panel`` is scanned multiple times.
    """
    unique, duplicates = split_unique_and_duplicates(panel, keys)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("dt"))
    return unique.union(
        duplicates.withColumn("_copy_no", row_number)
        .filter(F.col("_copy_no") == 1)
        .drop("_copy_no")
    )


def split_unique_and_duplicates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with unique ``keys`` and rows with potentially duplicate keys.

    Rows with arrays take about 30 times their stored size in memory, too much to sort a task's entire input. Instead,
    only key hashes are counted, and rows are hash-joined against the repeated ones. Hash collisions are harmless:
    the affected rows are returned with the duplicates.
    """
    key_hash = F.xxhash64(*keys)
    counts = df.groupBy(key_hash.alias("_key_hash")).count()
    duplicate_hashes = counts.filter(F.col("count") > 1).select("_key_hash")
    # Without a hint, Spark uses a sort-merge join when both sides are large.
    hinted_hashes = broadcast_if_small(
        duplicate_hashes, MAX_BROADCAST_HASHES, otherwise="shuffle_hash"
    )
    join_condition = key_hash == F.col("_key_hash")
    return df.join(hinted_hashes, join_condition, "left_anti"), df.join(
        hinted_hashes, join_condition, "left_semi"
    )


def date_ordered_window(by: Sequence[str] = ()) -> WindowSpec:
    """Return a window partitioned by ``by`` and ordered by date. Expects at most one row per day in each group."""
    return Window.partitionBy(*by).orderBy("dt")


def filter_date_range(
    df: DataFrame, start: datetime.date | None, end: datetime.date | None
) -> DataFrame:
    """Filter to dates from ``start`` to ``end`` inclusive. None leaves that side unbounded."""
    if start is not None:
        df = df.filter(F.col("dt") >= date_literal(start))
    return df if end is None else df.filter(F.col("dt") <= date_literal(end))


def filter_dates(df: DataFrame, dates: Collection[datetime.date]) -> DataFrame:
    """Filter to the given dates, skipping files that contain none of them."""
    predicate = F.col("dt").isin([date_literal(date) for date in dates])
    for date in _GREGORIAN_CUTOVER_GAP.intersection(dates):
        predicate |= F.datediff("dt", date_literal(date)) == 0
    return df.filter(predicate)


def days_before_max_date(df: DataFrame, days: int) -> Column:
    """Return the latest date in ``df`` minus ``days``, as a scalar subquery."""
    return df.select(F.date_sub(F.max("dt"), days)).scalar()


def trailing_days(daily: DataFrame, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Filter to the latest date and the ``days`` calendar days before it. Expects one row per day."""
    age_days = F.datediff(F.max("dt").over(Window.partitionBy()), "dt")
    return daily.withColumn("_age", age_days).filter(F.col("_age") <= days).drop("_age")


def distinct_days(df: DataFrame) -> list[datetime.date]:
    """Collect the sorted distinct dates in ``df``. The result size is bounded by the date range."""
    return sorted(row.dt for row in df.select("dt").distinct().collect())


def date_span_aggregates() -> list[Column]:
    """Return aggregate expressions for a group's row count and first and last dates."""
    return [
        F.count("*").alias("n_rows"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    ]


def daily_totals(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return total sales as ``actual`` for each ``by`` group and observed day."""
    return (
        deduplicate_daily_rows(panel)
        .groupBy(*by, "dt")
        .agg(total(TARGET).alias("actual"))
    )


def fill_calendar(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a row of nulls for each missing date within a group's date range; ``observed`` flags the original rows.

    Each row is exploded over the gap that follows it, which avoids joining a calendar table.
    """
    gap_end = F.coalesce(
        F.date_sub(F.lead("dt").over(date_ordered_window(by)), 1), "dt"
    )
    exploded = daily.withColumn("_gap", F.datediff(gap_end, "dt")).withColumn(
        "_offset", F.explode(F.sequence(F.lit(0), "_gap"))
    )
    is_observed = F.col("_offset") == 0
    measures = [
        F.when(is_observed, F.col(name)).alias(name)
        for name in daily.columns
        if name not in (*by, "dt")
    ]
    return exploded.select(
        *by,
        F.date_add("dt", "_offset").alias("dt"),
        is_observed.alias("observed"),
        *measures,
    )


def daily_regressors(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return total sales ``y`` and each regressor's mean for every calendar day. Missing days have zero sales."""
    means = [F.avg(name).alias(name) for name in REGRESSORS]
    daily = (
        deduplicate_daily_rows(panel)
        .groupBy(*by, "dt")
        .agg(F.sum(TARGET).alias("y"), *means)
    )
    return fill_calendar(daily, by).drop("observed").fillna({"y": 0.0})
