"""Feature tables for the tree models and the additive model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.missing import total
from shelfcast.operators import features, panel, series_state, splits
from shelfcast.operators.features import HOURLY_COLUMNS
from shelfcast.plans import maintain
from shelfcast.queries import sql
from shelfcast.queries.ingest import UPSERT_PANEL_SQL
from shelfcast.schema import (
    CALENDAR_FEATURES,
    HISTORY_FEATURES,
    HOURLY_FEATURES,
    KEY,
    REGRESSORS,
    SERIES_KEY,
    TARGET,
)
from shelfcast.session import new_scratch_path
from shelfcast.sources.tables import read_panel, read_panel_feed

SERIES_WINDOW = "WINDOW series AS (PARTITION BY store_id, product_id ORDER BY dt)"
CALENDAR_EXPRS = "(isodow(dt) - 1)::INT AS dayofweek, (isodow(dt) > 5)::INT AS is_weekend, month(dt)::INT AS month"
HISTORY_EXPRS = """
    lag(sale_amount, 1) OVER series AS lag_1, lag(sale_amount, 7) OVER series AS lag_7,
    avg(sale_amount) OVER (series ROWS 6 PRECEDING) AS roll_7_mean,
    avg(sale_amount) OVER (series ROWS 29 PRECEDING) AS roll_30_mean"""
# The same four features for the next day, computed from the date-ordered ``sales`` list.
TAIL_HISTORY_EXPRS = """
    sales[-1] AS lag_1, if(len(sales) >= 7, sales[-7], sales[-1]) AS lag_7,
    list_avg(list_reverse(sales)[:7]) AS roll_7_mean, list_avg(list_reverse(sales)[:30]) AS roll_30_mean"""

_WITH_HOURLY = f"""(
    SELECT *, len(hours_sale)::INT AS hours_sale_len,
           if(hours_sale IS NULL, NULL, coalesce(list_sum(slots), 0)) AS hours_sale_sum,
           list_avg(slots) AS hours_sale_mean, list_max(slots) AS hours_sale_max,
           len(list_filter(hours_stock_status, lambda status: status > 0))
               / nullif(len(hours_stock_status), 0) AS instock_frac
    FROM (SELECT *, list_filter(hours_sale, lambda slot: NOT isnan(slot)) AS slots FROM {sql.PANEL}))"""
_ALL_FEATURES = (
    f"(SELECT *, {CALENDAR_EXPRS}, {HISTORY_EXPRS} FROM {_WITH_HOURLY} {SERIES_WINDOW})"
)
_WITH_SPLIT = f"""(
    SELECT *, CASE WHEN NOT usable THEN 'warmup' WHEN dt < max(if(usable, dt, NULL)) OVER () - 30 THEN 'train'
                   ELSE 'valid' END AS split
    FROM (SELECT *, lag_1 + lag_7 + roll_7_mean + roll_30_mean IS NOT NULL AS usable FROM {_ALL_FEATURES}))"""


def hourly_stock_features(spark: SparkSession, data: str) -> DataFrame:
    """Return the length, sum, mean and max of each day's hourly sales array, and the fraction of hours in stock."""
    return panel.deduplicate_daily_rows(
        features.summarise_hours(read_panel(spark, data))
    ).select(*KEY, *HOURLY_COLUMNS)


HOURLY_STOCK_FEATURES_SQL = (
    f"SELECT {sql.KEY}, {', '.join(HOURLY_COLUMNS)} FROM {_WITH_HOURLY}"
)


def build_features(spark: SparkSession, data: str) -> DataFrame:
    """Compute calendar, lag, rolling-mean and hourly features for every panel row."""
    features_df = features.build_features(read_panel(spark, data))
    return features_df.select(
        *KEY, TARGET, *CALENDAR_FEATURES, *HISTORY_FEATURES, *HOURLY_COLUMNS
    )


BUILD_FEATURES_SQL = f"""
SELECT {sql.KEY}, sale_amount, {", ".join((*CALENDAR_FEATURES, *HISTORY_FEATURES, *HOURLY_COLUMNS))}
FROM {_ALL_FEATURES}"""


def feature_matrix(spark: SparkSession, data: str) -> DataFrame:
    """Build the feature matrix: 17 ordered features, the label and the train/validation split, excluding warm-up rows."""
    return splits.feature_matrix(read_panel(spark, data)).rows


FEATURE_MATRIX_SQL = f"""
SELECT {sql.KEY}, split, {sql.FEATURE_LIST}, sale_amount FROM {_WITH_SPLIT} WHERE split <> 'warmup'"""


def leak_free_features(spark: SparkSession, data: str) -> DataFrame:
    """Build the feature matrix without target leakage: no feature uses same-day sales or stock."""
    return splits.feature_matrix(read_panel(spark, data), leak_free=True).rows


LEAK_FREE_FEATURES_SQL = f"""
SELECT {sql.KEY}, split, {sql.FEATURE_LIST}, sale_amount
FROM (SELECT * REPLACE (
          avg(sale_amount) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS roll_7_mean,
          avg(sale_amount) OVER (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS roll_30_mean,
          {", ".join(f"lag({name}) OVER series AS {name}" for name in HOURLY_FEATURES)})
      FROM {_WITH_SPLIT} {SERIES_WINDOW})
WHERE split <> 'warmup'"""


def split_summary(spark: SparkSession, data: str) -> DataFrame:
    """Return row counts, series counts and date ranges for the warm-up, train and validation splits."""
    return splits.split_summary(read_panel(spark, data))


SPLIT_SUMMARY_SQL = f"""
SELECT split, count(dt) AS n_rows, count(DISTINCT (store_id, product_id)) FILTER (dt IS NOT NULL) AS n_series,
       count(dt) - count(sale_amount) AS n_unlabelled, min(dt) AS first_dt, max(dt) AS last_dt
FROM (SELECT unnest(['warmup', 'train', 'valid']) AS split) LEFT JOIN {_WITH_SPLIT} USING (split)
GROUP BY split"""


def calendar_lag_features(spark: SparkSession, data: str) -> DataFrame:
    """Compute lags and rolling means over calendar days, so date gaps never pull in stale sales."""
    daily_rows = panel.deduplicate_daily_rows(read_panel(spark, data))
    return features.with_history_features(daily_rows, unit="days").select(
        *KEY, *HISTORY_FEATURES
    )


CALENDAR_LAG_FEATURES_SQL = f"""
SELECT store_id, product_id, today.dt,
       max(earlier.sale_amount) FILTER (today.dt - earlier.dt = 1) AS lag_1,
       max(earlier.sale_amount) FILTER (today.dt - earlier.dt = 7) AS lag_7,
       avg(earlier.sale_amount) FILTER (today.dt - earlier.dt < 7) AS roll_7_mean,
       avg(earlier.sale_amount) AS roll_30_mean
FROM {sql.PANEL} AS today JOIN {sql.PANEL} AS earlier USING (store_id, product_id)
WHERE today.dt - earlier.dt BETWEEN 0 AND 29
GROUP BY 1, 2, 3"""


def lag_features_by_keys(spark: SparkSession, data: str) -> DataFrame:
    """Compute lags and rolling means of total sales per store and category, and of mean discount per product."""
    daily_rows = panel.deduplicate_daily_rows(read_panel(spark, data))

    def build_level_features(
        level: str, keys: list[str], target_agg: Column
    ) -> DataFrame:
        aggregated = (
            daily_rows.dropna(subset=keys)
            .groupBy(*keys, "dt")
            .agg(target_agg.alias("target"))
        )
        return features.with_history_features(
            aggregated, keys=keys, target="target"
        ).select(
            F.lit(level).alias("level"),
            F.concat_ws("/", *keys).alias("member"),
            "dt",
            "target",
            *HISTORY_FEATURES,
        )

    category_features = build_level_features(
        "store_category", ["store_id", "first_category_id"], total(TARGET)
    )
    return category_features.union(
        build_level_features("product", ["product_id"], F.avg("discount"))
    )


LAG_FEATURES_BY_KEYS_SQL = f"""
SELECT *, {HISTORY_EXPRS.replace(TARGET, "target")}
FROM (SELECT 'store_category' AS level, store_id || '/' || first_category_id AS member, dt,
             coalesce(sum(sale_amount), 0) AS target
      FROM {sql.PANEL} WHERE first_category_id IS NOT NULL GROUP BY ALL
      UNION ALL
      SELECT 'product', product_id::TEXT, dt, avg(discount) FROM {sql.PANEL} GROUP BY ALL)
WINDOW series AS (PARTITION BY level, member ORDER BY dt)"""


def incremental_features(spark: SparkSession, data: str) -> DataFrame:
    """Create a feature table, incrementally update it from the feed, and return the result."""
    table = maintain.feature_table(spark, new_scratch_path(spark, "features"))
    maintain.create_feature_table(read_panel(spark, data), table)
    maintain.update_feature_table(read_panel_feed(spark, data), table)
    return table.read().select(*KEY, TARGET, *HISTORY_FEATURES)


INCREMENTAL_FEATURES_SQL = f"SELECT {sql.KEY}, sale_amount, {HISTORY_EXPRS} FROM ({UPSERT_PANEL_SQL}) {SERIES_WINDOW}"


def daily_regressors(spark: SparkSession, data: str) -> DataFrame:
    """Return total sales and mean regressors for every calendar day, including missing dates."""
    return panel.daily_regressors(read_panel(spark, data)).withColumnRenamed("dt", "ds")


DAILY_REGRESSORS_SQL = f"""
SELECT dt AS ds, coalesce(sum(sale_amount), 0) AS y, {", ".join(f"avg({name}) AS {name}" for name in REGRESSORS)}
FROM (SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt FROM demand_panel)
LEFT JOIN {sql.PANEL} USING (dt)
GROUP BY dt"""


def fill_series_calendar(spark: SparkSession, data: str) -> DataFrame:
    """Return one row per calendar day in each series' date range, filling missing sales with zero."""
    daily_rows = panel.deduplicate_daily_rows(read_panel(spark, data)).select(
        *KEY, F.col(TARGET).alias("y"), "discount"
    )
    return panel.fill_calendar(daily_rows, SERIES_KEY).fillna({"y": 0.0})


FILL_SERIES_CALENDAR_SQL = f"""
SELECT {sql.KEY}, stored.dt IS NOT NULL AS observed, coalesce(sale_amount, 0) AS y, discount
FROM (SELECT store_id, product_id, unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt
      FROM demand_panel GROUP BY 1, 2)
LEFT JOIN {sql.PANEL} AS stored USING ({sql.KEY})"""


def latest_per_series(spark: SparkSession, data: str) -> DataFrame:
    """Return the latest row of each series, whose values are held constant over the forecast horizon."""
    latest = series_state.latest_per_series(
        features.summarise_hours(read_panel(spark, data))
    )
    return latest.select(
        *KEY, "city_id", "first_category_id", TARGET, *REGRESSORS, *HOURLY_FEATURES
    )


LATEST_PER_SERIES_SQL = f"""
SELECT {sql.KEY}, city_id, first_category_id, sale_amount, {sql.REGRESSOR_LIST}, {", ".join(HOURLY_FEATURES)}
FROM {_WITH_HOURLY} QUALIFY dt = max(dt) OVER (PARTITION BY store_id, product_id)"""


def series_tail_state(spark: SparkSession, data: str) -> DataFrame:
    """Compute next-day lags and rolling means from the last 30 rows of each series."""
    tails = series_state.series_tails(
        panel.deduplicate_daily_rows(read_panel(spark, data))
    )
    return series_state.with_tail_state(tails).drop("tail")


SERIES_TAIL_STATE_SQL = f"""
SELECT store_id, product_id, last_dt, least(len(sales), 30)::INT AS n_tail, {TAIL_HISTORY_EXPRS}
FROM (SELECT store_id, product_id, max(dt) AS last_dt, list(sale_amount ORDER BY dt) AS sales
      FROM {sql.PANEL} GROUP BY ALL)"""


def next_day_frame(spark: SparkSession, data: str) -> DataFrame:
    """Build one feature row per series for the first forecast day."""
    matrix = splits.feature_matrix(read_panel(spark, data))
    return series_state.next_day_frame(matrix.state(matrix.last_day), matrix.last_day)


def forecast_state_sql(days_back: int = 0) -> str:
    """Build SQL for each series' sales history and latest values as of ``origin``, ``days_back`` days before the last date."""
    frozen_exprs = ", ".join(
        f"last({name} ORDER BY dt) AS {name}" for name in series_state.FROZEN_FEATURES
    )
    return f"""
        SELECT store_id, product_id, origin, list(sale_amount ORDER BY dt) AS sales, {frozen_exprs}
        FROM (SELECT *, max(dt) OVER () - {days_back} AS origin FROM ({FEATURE_MATRIX_SQL}))
        WHERE dt <= origin GROUP BY 1, 2, 3"""


NEXT_DAY_FRAME_SQL = f"""
SELECT {sql.KEY}, {CALENDAR_EXPRS}, {TAIL_HISTORY_EXPRS}, {", ".join(series_state.FROZEN_FEATURES)}
FROM (SELECT *, origin + 1 AS dt FROM ({forecast_state_sql()}))"""
