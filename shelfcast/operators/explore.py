"""Exploratory sales aggregates by category, time, holiday, promotion and weather."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.missing import nan_to_null, safe_divide, total
from shelfcast.operators.features import with_calendar_features
from shelfcast.operators.ordering import rank_by
from shelfcast.operators.panel import (
    daily_totals,
    deduplicate_daily_rows,
    deduplicate_wide_daily_rows,
)
from shelfcast.schema import TARGET, WEATHER
from shelfcast.session import checkpoint

CATEGORY_COLUMN = "first_category_id"
TOP_CATEGORIES = 15


def top_categories(
    panel: DataFrame, by: Sequence[str] = (), limit: int = TOP_CATEGORIES
) -> DataFrame:
    """Return the best-selling categories in each ``by`` group, with their ``total`` and ``rank``."""
    return _rank_categories(deduplicate_daily_rows(panel), by, limit)


def mean_sales_by_group(
    panel: DataFrame, by: Sequence[str] = ("holiday_flag",)
) -> DataFrame:
    """Return the count and mean of non-null item sales per ``by`` group, excluding null group keys."""
    deduplicated = deduplicate_daily_rows(panel.dropna(subset=list(by)))
    return deduplicated.groupBy(*by).agg(
        F.count(TARGET).alias("n"), F.avg(TARGET).alias("mean_sale")
    )


def holiday_promotion_lift(panel: DataFrame) -> DataFrame:
    """Return each category's mean sales by holiday and promotion flag, and the ``lift`` over days with neither."""
    means = mean_sales_by_group(
        panel.filter(F.col(TARGET).isNotNull()),
        [CATEGORY_COLUMN, "holiday_flag", "activity_flag"],
    )
    baseline = F.when(
        (F.col("holiday_flag") == 0) & (F.col("activity_flag") == 0), F.col("mean_sale")
    )
    return means.withColumn(
        "lift",
        safe_divide(
            F.col("mean_sale"),
            F.max(baseline).over(Window.partitionBy(CATEGORY_COLUMN)),
        ),
    )


def weekday_seasonality(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the mean daily total for each weekday and its ratio to the group's overall daily mean."""
    weekday_stats = (
        with_calendar_features(daily_totals(panel, by))
        .groupBy(*by, "dayofweek")
        .agg(
            F.count("*").alias("n_days"),
            F.avg("actual").alias("mean_total"),
            F.sum("actual").alias("_sum"),
        )
    )
    group_window = Window.partitionBy(*by)
    daily_mean = F.sum("_sum").over(group_window) / F.sum("n_days").over(group_window)
    return weekday_stats.withColumn(
        "seasonal_index", safe_divide(F.col("mean_total"), daily_mean)
    ).drop("_sum")


def weather_impact(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the correlation and least-squares slope of item sales against each weather column."""

    def build_stats(weather_col: str):
        both_present = F.col(weather_col).isNotNull() & F.col(TARGET).isNotNull()
        x = F.when(both_present, F.col(weather_col))
        y = F.when(both_present, F.col(TARGET))
        # Floating-point error can give a constant column a tiny variance, so compare min and max instead.
        x_varies = F.min(x) < F.max(x)
        y_varies = F.min(y) < F.max(y)
        covariance = F.covar_pop(x, y)
        return F.struct(
            F.lit(weather_col).alias("weather"),
            F.count(x).alias("n"),
            F.when(
                x_varies & y_varies,
                F.try_divide(covariance, F.sqrt(F.var_pop(x) * F.var_pop(y))),
            ).alias("correlation"),
            F.when(x_varies, F.try_divide(covariance, F.var_pop(x))).alias("slope"),
        )

    df = deduplicate_daily_rows(panel.dropna(subset=list(by)) if by else panel)
    return (
        df.groupBy(*by)
        .agg(F.array(*map(build_stats, WEATHER)).alias("impacts"))
        .select(*by, F.inline("impacts"))
    )


def explode_hours(panel: DataFrame) -> DataFrame:
    """Explode ``hours_sale`` to one row per hour. A null or empty array yields one row with hour 0 and null sales."""
    hourly = deduplicate_wide_daily_rows(panel).select(
        "product_id",
        "store_id",
        "dt",
        F.posexplode_outer("hours_sale").alias("hour", "slot"),
    )
    return hourly.select(
        "product_id",
        "store_id",
        "dt",
        nan_to_null("slot").alias("hours_sale"),
        F.coalesce("hour", F.lit(0)).alias("hour"),
    )


def hourly_profile(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return mean sales and the in-stock share for each hour of the day. A missing status counts as out of stock."""
    daily = deduplicate_wide_daily_rows(panel)
    hourly = daily.select(
        *by, "hours_stock_status", F.posexplode("hours_sale").alias("hour", "slot")
    )
    in_stock = F.get("hours_stock_status", "hour") > 0
    return hourly.groupBy(*by, "hour").agg(
        F.count("*").alias("n_slots"),
        F.avg(nan_to_null("slot")).alias("mean_sale"),
        (F.count_if(in_stock) / F.count("*")).alias("instock_share"),
    )


def sales_overview(panel: DataFrame) -> DataFrame:
    """Return the daily trend, top categories, holiday effect and hourly profile as (section, label, value) rows.

    The first three share one scan, which pre-aggregates the panel by day, category and holiday flag.
    """
    aggregated = checkpoint(
        deduplicate_daily_rows(panel)
        .groupBy("dt", CATEGORY_COLUMN, "holiday_flag")
        .agg(F.sum(TARGET).alias(TARGET), F.count(TARGET).alias("n"))
    )
    by_holiday = aggregated.filter(F.col("holiday_flag").isNotNull()).groupBy(
        "holiday_flag"
    )
    sections = {
        "daily": aggregated.groupBy("dt").agg(total(TARGET)),
        "category": _rank_categories(aggregated, (), TOP_CATEGORIES).select(
            CATEGORY_COLUMN, "total"
        ),
        "holiday": by_holiday.agg(F.try_divide(F.sum(TARGET), F.sum("n"))),
        "hour": hourly_profile(panel).select("hour", "mean_sale"),
    }
    section_dfs = (
        df.toDF("label", "value").select(
            F.lit(name).alias("section"), F.col("label").cast("string"), "value"
        )
        for name, df in sections.items()
    )
    return reduce(DataFrame.unionByName, section_dfs)


def _rank_categories(sales: DataFrame, by: Sequence[str], limit: int) -> DataFrame:
    totals = (
        sales.filter(F.col(CATEGORY_COLUMN).isNotNull())
        .groupBy(*by, CATEGORY_COLUMN)
        .agg(total(TARGET).alias("total"))
    )
    rank = rank_by(F.round("total", 6).desc(), CATEGORY_COLUMN, within=by)
    return totals.withColumn("rank", rank).filter(F.col("rank") <= limit)
