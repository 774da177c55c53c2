"""Model features: calendar, hourly statistics, lags and rolling means."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.errors import SchemaError
from shelfcast.functions.dates import calendar_features, date_literal
from shelfcast.functions.hourly import (
    positive_fraction,
    slot_statistics,
    complete_day_sum,
)
from shelfcast.operators.feed import VERSION_ORDER
from shelfcast.operators.panel import date_ordered_window, deduplicate_daily_rows
from shelfcast.schema import (
    HISTORY_FEATURES,
    HOURLY_FEATURES,
    KEY,
    LAGS,
    MEAN_WINDOWS,
    SERIES_KEY,
    TAIL_LENGTH,
    TARGET,
)
from shelfcast.session import broadcast_if_small

WindowUnit = Literal["rows", "days"]
StoredRowsReader = Callable[[DataFrame], DataFrame]

HOURLY_COLUMNS = (
    "hours_sale_len",
    "hours_sale_sum",
    "hours_sale_mean",
    "hours_sale_max",
    "instock_frac",
)


def with_calendar_features(df: DataFrame) -> DataFrame:
    """Add the weekday, weekend flag and month of ``dt``."""
    return df.withColumns(calendar_features("dt"))


def summarise_hours(df: DataFrame, *, positive_is_in_stock: bool = True) -> DataFrame:
    """Replace the two hourly arrays with the five ``HOURLY_COLUMNS``.

    The arrays dominate row size, so call this before any shuffle. Pass ``positive_is_in_stock=False`` for sources
    where a positive status marks a stock-out.
    """
    statistics = slot_statistics("hours_sale", F.col("_whole_sum"))
    positive_share = positive_fraction("hours_stock_status")
    return (
        df.withColumn("_whole_sum", complete_day_sum("hours_sale"))
        .withColumns(
            {f"hours_sale_{name}": value for name, value in statistics.items()}
        )
        .withColumn(
            "instock_frac",
            positive_share if positive_is_in_stock else 1 - positive_share,
        )
        .drop("_whole_sum", "hours_sale", "hours_stock_status")
    )


def lag_features(
    lags: Sequence[int] = LAGS,
    unit: WindowUnit = "rows",
    *,
    keys: Sequence[str] = SERIES_KEY,
    target: str = TARGET,
) -> dict[str, Column]:
    """Build lags of ``target``, in rows or calendar days, within each series identified by ``keys``."""
    if unit == "rows":
        return {
            f"lag_{lag}": F.lag(target, lag).over(date_ordered_window(keys))
            for lag in lags
        }
    return {
        f"lag_{lag}": F.max(target).over(_window_frame(keys, -lag, -lag, unit))
        for lag in lags
    }


def rolling_features(
    sizes: Sequence[int] = MEAN_WINDOWS,
    unit: WindowUnit = "rows",
    *,
    include_current: bool = True,
    keys: Sequence[str] = SERIES_KEY,
    target: str = TARGET,
) -> dict[str, Column]:
    """Build per-series rolling means of ``target`` over rows or calendar days. Only one non-null value is required."""
    end = 0 if include_current else -1
    return {
        f"roll_{size}_mean": F.avg(target).over(
            _window_frame(keys, end - size + 1, end, unit)
        )
        for size in sizes
    }


def with_history_features(
    daily: DataFrame,
    unit: WindowUnit = "rows",
    *,
    keys: Sequence[str] = SERIES_KEY,
    target: str = TARGET,
) -> DataFrame:
    """Add the standard lags and rolling means of ``target``. Rows must be unique by ``keys`` and day."""
    if missing_cols := [
        name for name in (*keys, "dt", target) if name not in daily.columns
    ]:
        raise SchemaError(f"lags need the absent columns {', '.join(missing_cols)}")
    feature_kwargs = {"unit": unit, "keys": keys, "target": target}
    return daily.withColumns(
        lag_features(**feature_kwargs) | rolling_features(**feature_kwargs)
    )


def build_features(panel: DataFrame, *, leak_free: bool = False) -> DataFrame:
    """Build all features for each store, product and day.

    The standard rolling means and hourly features include same-day sales. This target leakage makes holdout metrics
    far better than real forecast accuracy. With ``leak_free`` these features end at the series' previous row.
    """
    daily = with_calendar_features(deduplicate_daily_rows(summarise_hours(panel)))
    if not leak_free:
        return with_history_features(daily)
    lagged_hourly = {
        name: F.lag(name).over(date_ordered_window(SERIES_KEY))
        for name in HOURLY_FEATURES
    }
    return daily.withColumns(
        lag_features() | rolling_features(include_current=False) | lagged_hourly
    )


def is_warmup() -> Column:
    """Return a predicate for rows missing a history feature, such as the first seven of every series.

    Every rolling mean includes the previous row, so checking the lags is sufficient and avoids computing the means.
    """
    return F.expr(" OR ".join(f"lag_{lag} IS NULL" for lag in LAGS))


def compute_feature_updates(
    read_stored: StoredRowsReader,
    changes: DataFrame,
    order: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """Return the feature rows upserted by ``changes`` and the 29 after each, with recomputed lags and means.

    ``read_stored`` returns the feature table's rows for a DataFrame of series keys. Stored rows and changes must each
    be unique by series and day. When both have a row for a day, the one that is greater by ``order`` is kept.
    """
    min_date = date_literal(changes.agg(F.min("dt")).first()[0])
    changed_series = broadcast_if_small(changes.select(*SERIES_KEY).distinct())
    existing = read_stored(changed_series).filter(F.col("dt") >= min_date)
    combined = (
        existing.drop(*HISTORY_FEATURES)
        .unionByName(
            changes.withColumn("_arrived", F.lit(True)), allowMissingColumns=True
        )
        .unionByName(
            _lookback_sales(min_date, read_stored, changed_series),
            allowMissingColumns=True,
        )
    )
    next_date = F.lead("dt").over(
        Window.partitionBy(*SERIES_KEY).orderBy("dt", *order, F.desc("_arrived"))
    )
    merged = combined.withColumn("_replaced", next_date.eqNullSafe(F.col("dt"))).filter(
        ~F.col("_replaced")
    )
    is_affected = F.max("_arrived").over(
        _window_frame(SERIES_KEY, 1 - TAIL_LENGTH, 0, "rows")
    )
    return (
        with_history_features(merged)
        .withColumn("_in_reach", is_affected)
        .filter("_in_reach")
        .select(*existing.columns)
    )


def _lookback_sales(
    cutoff_date: Column, read_stored: StoredRowsReader, series: DataFrame
) -> DataFrame:
    """Return sales before ``cutoff_date``, including the last 30 rows of each of the ``series``.

    The preceding two months cover nearly all series. Only the remaining sparse series read older history, so
    an update's shuffle size does not grow with the age of the table.
    """
    start = F.date_sub(cutoff_date, 2 * TAIL_LENGTH)
    recent = (
        read_stored(series)
        .filter(F.col("dt").between(start, cutoff_date - 1))
        .select(*KEY, TARGET)
    )
    covered_series = (
        recent.groupBy(*SERIES_KEY).count().filter(F.col("count") >= TAIL_LENGTH)
    )
    sparse_series = broadcast_if_small(
        series.join(covered_series, list(SERIES_KEY), "left_anti")
    )
    return recent.union(
        read_stored(sparse_series).filter(F.col("dt") < start).select(*KEY, TARGET)
    )


def _window_frame(
    keys: Sequence[str], start: int, end: int, unit: WindowUnit
) -> WindowSpec:
    if unit == "rows":
        return date_ordered_window(keys).rowsBetween(start, end)
    return Window.partitionBy(*keys).orderBy(F.unix_date("dt")).rangeBetween(start, end)
