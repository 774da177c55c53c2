"""Aggregate hourly point-of-sale readings into daily panel rows and store totals. Aggregations support streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import epoch_hour_to_date, epoch_hour
from shelfcast.functions.hourly import (
    positive_fraction,
    slot_statistics,
    complete_day_sum,
)
from shelfcast.functions.metrics import mape_safe, pair_count, rmse
from shelfcast.functions.missing import total
from shelfcast.operators.feed import latest_per_key
from shelfcast.schema import HOURS_PER_DAY, KEY, SERIES_KEY

READING_ORDER = ("received_at", "reading_id")


def valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a series key and ``hour_start``, converted to the epoch ``hour`` and UTC date ``dt``."""
    hour = epoch_hour("hour_start")
    valid = readings.dropna(subset=[*SERIES_KEY, "hour_start"])
    return valid.withColumns({"hour": hour, "dt": epoch_hour_to_date(hour)}).drop(
        "hour_start"
    )


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return the most recently received reading for each series and hour, breaking ties by highest id."""
    return latest_per_key(readings, [*SERIES_KEY, "hour"], READING_ORDER)


def pivot_readings_to_daily(
    readings: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Pivot the latest readings into 24-hour sales and stock arrays per series and day, with null for missing hours.

    Each hour is a separate max aggregate, so a day's state has a fixed size regardless of how often it is updated.
    """
    reading = F.struct(*READING_ORDER, "hour_sale", "stock_status")
    hourly = readings.withColumns(
        {"_reading": reading, "_slot": F.pmod("hour", F.lit(HOURS_PER_DAY))}
    )
    slot_aggs_sql = ", ".join(
        f"max(_reading) FILTER (WHERE _slot = {slot})" for slot in range(HOURS_PER_DAY)
    )
    daily = hourly.groupBy(*KEY, *extra_keys).agg(
        F.expr(f"array({slot_aggs_sql})").alias("slots")
    )
    return daily.select(
        *KEY,
        F.array_size(F.array_compact("slots")).alias("n_hours"),
        F.col("slots.hour_sale").alias("hours_sale"),
        F.col("slots.stock_status").alias("hours_stock_status"),
    )


def with_day_summary(daily: DataFrame) -> DataFrame:
    """Add total sales, the peak hour and its sales, and the fraction of hours in stock to pivoted daily rows."""
    sales_stats = slot_statistics("hours_sale", F.col("_whole_sum"))
    return (
        daily.withColumn("_whole_sum", complete_day_sum("hours_sale"))
        .withColumns(
            {"sale_amount": sales_stats["sum"], "hours_sale_max": sales_stats["max"]}
        )
        .withColumn(
            "peak_hour",
            (F.array_position("hours_sale", F.col("hours_sale_max")) - 1).cast("int"),
        )
        .withColumn("instock_frac", positive_fraction("hours_stock_status"))
        .drop("_whole_sum")
    )


def hourly_store_errors(deduplicated_readings: DataFrame) -> DataFrame:
    """Compare each store's hourly sales with the same hour of the previous day, with rolling 24-hour error metrics."""
    totals = deduplicated_readings.groupBy("store_id", "hour").agg(
        F.round(total("hour_sale"), 6).alias("y_true")
    )
    store_window = Window.partitionBy("store_id").orderBy("hour")
    previous_day_sales = F.max("y_true").over(
        store_window.rangeBetween(-HOURS_PER_DAY, -HOURS_PER_DAY)
    )
    rolling_window = store_window.rangeBetween(1 - HOURS_PER_DAY, 0)
    return totals.withColumn("y_pred", previous_day_sales).withColumns(
        {
            "n_hours": pair_count("y_true", "y_pred", rolling_window).cast("int"),
            "rmse_24h": rmse("y_true", "y_pred", rolling_window),
            "mape_24h": mape_safe("y_true", "y_pred", rolling_window),
        }
    )
