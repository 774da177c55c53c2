"""Profiles, samples and exploratory aggregates of the sales panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import explore, panel, profile, sampling
from shelfcast.operators.explore import CATEGORY_COLUMN
from shelfcast.operators.features import with_calendar_features
from shelfcast.operators.ordering import with_row_number
from shelfcast.plans.explore import explore as run_exploration
from shelfcast.queries import sql
from shelfcast.schema import KEY, PANEL, SERIES_KEY, TARGET, WEATHER
from shelfcast.session import new_scratch_path
from shelfcast.sources.tables import panel_path, read_panel


def panel_summary(spark: SparkSession, data: str) -> DataFrame:
    """Return the raw row count and date range per store."""
    return (
        read_panel(spark, data).groupBy("store_id").agg(*panel.date_span_aggregates())
    )


PANEL_SUMMARY_SQL = """
SELECT store_id, count(*) AS n_rows, min(dt) AS first_dt, max(dt) AS last_dt FROM demand_panel GROUP BY ALL"""


def daily_totals(spark: SparkSession, data: str) -> DataFrame:
    """Return total sales for each observed day."""
    return panel.daily_totals(read_panel(spark, data))


DAILY_TOTALS_SQL = (
    f"SELECT dt, coalesce(sum(sale_amount), 0) AS actual FROM {sql.PANEL} GROUP BY ALL"
)


def top_categories(spark: SparkSession, data: str) -> DataFrame:
    """Return the 15 best-selling categories across all stores."""
    return explore.top_categories(read_panel(spark, data))


TOP_CATEGORIES_SQL = f"""
SELECT *, row_number() OVER (ORDER BY round(total, 6) DESC, first_category_id)::INT AS rank
FROM (SELECT first_category_id, coalesce(sum(sale_amount), 0) AS total
      FROM {sql.PANEL} WHERE first_category_id IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 15"""


def top_categories_by_store(spark: SparkSession, data: str) -> DataFrame:
    """Return the 15 best-selling categories per store."""
    return explore.top_categories(read_panel(spark, data), ["store_id"])


TOP_CATEGORIES_BY_STORE_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY round(total, 6) DESC, first_category_id)::INT AS rank
FROM (SELECT store_id, first_category_id, coalesce(sum(sale_amount), 0) AS total
      FROM {sql.PANEL} WHERE first_category_id IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 15"""


def holiday_effect(spark: SparkSession, data: str) -> DataFrame:
    """Return mean item sales on holidays and non-holidays."""
    return explore.mean_sales_by_group(read_panel(spark, data))


HOLIDAY_EFFECT_SQL = f"""
SELECT holiday_flag, count(sale_amount) AS n, avg(sale_amount) AS mean_sale
FROM {sql.PANEL} WHERE holiday_flag IS NOT NULL GROUP BY ALL"""


def holiday_promotion_effect(spark: SparkSession, data: str) -> DataFrame:
    """Return mean sales by category, holiday flag and promotion flag, and the lift over days with neither flag set."""
    return explore.holiday_promotion_lift(read_panel(spark, data))


HOLIDAY_PROMOTION_EFFECT_SQL = f"""
WITH effect AS (
    SELECT first_category_id, holiday_flag, activity_flag, count(*) AS n, avg(sale_amount) AS mean_sale
    FROM {sql.PANEL} WHERE first_category_id + holiday_flag + activity_flag + sale_amount IS NOT NULL GROUP BY ALL)
SELECT effect.*, effect.mean_sale / ordinary.mean_sale AS lift
FROM effect
LEFT JOIN (FROM effect WHERE holiday_flag = 0 AND activity_flag = 0 AND round(mean_sale, 9) <> 0) AS ordinary
USING (first_category_id)"""


def explode_hours(spark: SparkSession, data: str) -> DataFrame:
    """Explode hourly sales into one row per store, product, day and hour."""
    return explore.explode_hours(read_panel(spark, data))


_HOURLY_SLOTS = f"""(
    SELECT *, {sql.nan_to_null("hours_sale[hour + 1]")} AS slot, hours_stock_status[hour + 1] AS status
    FROM (SELECT *, unnest(range(greatest(len(hours_sale), 1)))::INT AS hour FROM {sql.PANEL}))"""
_SLOT_AGGREGATES = "count(*) AS n_slots, avg(slot) AS mean_sale, count(*) FILTER (status > 0) / count(*) AS instock_share"

EXPLODE_HOURS_SQL = (
    f"SELECT product_id, store_id, dt, slot AS hours_sale, hour FROM {_HOURLY_SLOTS}"
)


def hourly_profile(spark: SparkSession, data: str) -> DataFrame:
    """Return mean sales and stock availability by hour of day across all stores."""
    return explore.hourly_profile(read_panel(spark, data))


HOURLY_PROFILE_SQL = f"SELECT hour, {_SLOT_AGGREGATES} FROM {_HOURLY_SLOTS} WHERE len(hours_sale) > 0 GROUP BY ALL"


def hourly_profile_by_category(spark: SparkSession, data: str) -> DataFrame:
    """Return mean sales and stock availability by category, weekend flag and hour of day."""
    df = with_calendar_features(
        read_panel(spark, data).filter(F.col(CATEGORY_COLUMN).isNotNull())
    )
    return explore.hourly_profile(df, [CATEGORY_COLUMN, "is_weekend"])


HOURLY_PROFILE_BY_CATEGORY_SQL = f"""
SELECT first_category_id, (isodow(dt) > 5)::INT AS is_weekend, hour, {_SLOT_AGGREGATES}
FROM {_HOURLY_SLOTS} WHERE len(hours_sale) > 0 AND first_category_id IS NOT NULL GROUP BY ALL"""


def explore_sales_report(spark: SparkSession, data: str) -> DataFrame:
    """Run the exploration job and return the daily trend, top categories, holiday effect and hourly profile in one table."""
    return run_exploration(spark, panel_path(data), new_scratch_path(spark, "explore"))


EXPLORE_SALES_REPORT_SQL = f"""
SELECT 'daily' AS section, dt::TEXT AS label, actual AS value FROM ({DAILY_TOTALS_SQL})
UNION ALL SELECT 'category', first_category_id::TEXT, total FROM ({TOP_CATEGORIES_SQL})
UNION ALL SELECT 'holiday', holiday_flag::TEXT, mean_sale FROM ({HOLIDAY_EFFECT_SQL})
UNION ALL SELECT 'hour', hour::TEXT, mean_sale FROM ({HOURLY_PROFILE_SQL})"""


def weekday_seasonality(spark: SparkSession, data: str) -> DataFrame:
    """Return each store's mean daily sales by day of week and the ratio to its overall daily mean."""
    return explore.weekday_seasonality(read_panel(spark, data), ["store_id"])


WEEKDAY_SEASONALITY_SQL = f"""
SELECT store_id, (isodow(dt) - 1)::INT AS dayofweek, count(*) AS n_days, avg(total) AS mean_total,
       CASE WHEN round(any_value(average_day), 9) <> 0 THEN avg(total) / any_value(average_day) END AS seasonal_index
FROM (SELECT *, avg(total) OVER (PARTITION BY store_id) AS average_day
      FROM (SELECT store_id, dt, coalesce(sum(sale_amount), 0) AS total FROM {sql.PANEL} GROUP BY ALL))
GROUP BY 1, 2"""


def weather_impact_by_city(spark: SparkSession, data: str) -> DataFrame:
    """Return the correlation and regression slope of item sales against rain, temperature, humidity and wind per city."""
    return explore.weather_impact(read_panel(spark, data), ["city_id"])


WEATHER_IMPACT_BY_CITY_SQL = f"""
SELECT city_id, weather, count(x + y) AS n,
       CASE WHEN count(DISTINCT x + 0 * y) > 1 AND count(DISTINCT y + 0 * x) > 1 THEN corr(y, x) END AS correlation,
       CASE WHEN count(DISTINCT x + 0 * y) > 1 THEN regr_slope(y, x) END AS slope
FROM (SELECT city_id, sale_amount AS y, unnest({list(WEATHER)}) AS weather, unnest([{", ".join(WEATHER)}]) AS x
      FROM {sql.PANEL} WHERE city_id IS NOT NULL)
GROUP BY 1, 2"""


def column_profile(spark: SparkSession, data: str) -> DataFrame:
    """Return the data type and missing-value count of each panel column, ranked by missing count descending."""
    return profile.column_profile(read_panel(spark, data))


COLUMN_PROFILE_SQL = f"""
SELECT *, row_number() OVER (ORDER BY n_missing DESC, column_name)::INT AS rank, rank <= 10 AS in_top_10
FROM (SELECT unnest({list(PANEL)}) AS column_name, unnest({list(PANEL.values())}) AS data_type,
             unnest(present) AS n_present, n_rows - unnest(present) AS n_missing
      FROM (SELECT [{", ".join(f"count({name})" for name in PANEL)}] AS present, count(*) AS n_rows
            FROM {sql.STORED_PANEL}))"""


def describe_numeric(spark: SparkSession, data: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each numeric panel column."""
    return profile.describe_numeric(read_panel(spark, data))


DESCRIBE_NUMERIC_SQL = f"""
SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (SELECT COLUMNS(* EXCLUDE (dt, hours_sale, hours_stock_status))::DOUBLE FROM {sql.STORED_PANEL}
      UNION ALL BY NAME SELECT NULL AS store_id)
UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
GROUP BY ALL"""


def store_sales_quartiles_approx(spark: SparkSession, data: str) -> DataFrame:
    """Return approximate quartiles of daily item sales per store."""
    return profile.approximate_quartiles(read_panel(spark, data), ["store_id"])


def series_coverage(spark: SparkSession, data: str) -> DataFrame:
    """Return the row count and date range of each series, with duplicate, gap and staleness statistics."""
    return profile.series_coverage(read_panel(spark, data))


SERIES_COVERAGE_SQL = f"""
SELECT store_id, product_id, count(*) AS n_rows, count(DISTINCT dt) AS n_days, min(dt) AS first_dt,
       max(dt) AS last_dt, max(dt) - min(dt) + 1 - count(DISTINCT dt) AS absent_days,
       greatest(max(step) - 1, 0)::INT AS longest_gap, (max(last_day) - max(dt))::INT AS stale_days,
       count(DISTINCT dt) FILTER (sale_amount IS NULL) AS null_sale_days
FROM (SELECT *, dt - lag(dt) OVER (PARTITION BY store_id, product_id ORDER BY dt) AS step, max(dt) OVER () AS last_day
      FROM {sql.STORED_PANEL})
GROUP BY 1, 2"""


def sort_panel(spark: SparkSession, data: str) -> DataFrame:
    """Assign global row numbers to the deduplicated panel, in series order and in date order."""
    sales = panel.deduplicate_daily_rows(read_panel(spark, data)).select(*KEY, TARGET)
    return with_row_number(
        with_row_number(sales, "series_position", KEY),
        "date_position",
        ["dt", *SERIES_KEY],
    )


SORT_PANEL_SQL = f"""
SELECT {sql.KEY}, sale_amount, row_number() OVER (ORDER BY {sql.KEY}) AS series_position,
       row_number() OVER (ORDER BY dt, store_id, product_id) AS date_position
FROM {sql.PANEL}"""


def sample_exact(spark: SparkSession, data: str) -> DataFrame:
    """Return a deterministic uniform sample of exactly 200,000 panel rows."""
    return sampling.sample_exact(
        read_panel(spark, data).select(*KEY, CATEGORY_COLUMN, TARGET)
    )


def sample_whole_series(spark: SparkSession, data: str) -> DataFrame:
    """Return the full history of a deterministic uniform 5% sample of series."""
    return sampling.sample_whole_series(read_panel(spark, data)).select(*KEY, TARGET)


def sample_temperature_pairs(spark: SparkSession, data: str) -> DataFrame:
    """Sample up to 10,000 (temperature, sales) pairs for a scatter plot."""
    return sampling.sample_pairs(read_panel(spark, data))
