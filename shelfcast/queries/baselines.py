"""Naive and moving-average forecasts at chain, store and series level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import baselines
from shelfcast.operators.panel import trailing_days
from shelfcast.plans.explore import score_baselines
from shelfcast.queries import sql
from shelfcast.queries.explore import DAILY_TOTALS_SQL
from shelfcast.session import new_scratch_path
from shelfcast.sources.tables import panel_path, read_panel


def _baselines_sql(daily_sales_sql: str, partition_clause: str = "") -> str:
    moving_averages = ", ".join(
        f"if(count(actual) OVER last_{size} = {size}, avg(actual) OVER last_{size}, NULL) AS {name}"
        for name, size in baselines.BASELINE_SIZES.items()
    )
    window_specs = ", ".join(
        f"last_{size} AS ({partition_clause} ORDER BY dt ROWS BETWEEN {size} PRECEDING AND 1 PRECEDING)"
        for size in baselines.BASELINE_SIZES.values()
    )
    return f"SELECT *, {moving_averages} FROM ({daily_sales_sql}) WINDOW {window_specs}"


_CHAIN_BASELINES = _baselines_sql(DAILY_TOTALS_SQL)
_ITEM_SALES = f"SELECT {sql.KEY}, sale_amount AS actual FROM {sql.PANEL}"
EVALUABLE_ITEMS = f"""(
    FROM ({_baselines_sql(_ITEM_SALES, "PARTITION BY store_id, product_id")}) WHERE actual + ma30 IS NOT NULL)"""
UNPIVOT_BASELINES = (
    "unnest(['Naive', 'MA7', 'MA30']) AS model, unnest([naive, ma7, ma30]) AS pred"
)
BASELINE_SCORES = f"""
    SELECT model, count(pred) AS n_days, {sql.errors("actual", "pred")}
    FROM (SELECT actual, {UNPIVOT_BASELINES} FROM (FROM ({_CHAIN_BASELINES}) UNION ALL BY NAME SELECT NULL AS dt)) GROUP BY model"""


def baseline_report(spark: SparkSession, data: str) -> DataFrame:
    """Run the baseline job and return error metrics for the naive, 7-day and 30-day forecasts of total daily sales."""
    return score_baselines(
        spark, panel_path(data), new_scratch_path(spark, "baselines")
    )


BASELINE_REPORT_SQL = f"""
SELECT model, count(pred) AS n_days, {sql.rmse("actual", "pred")} AS rmse,
       {sql.mape("actual", "pred", floor=sql.EPSILON)} AS mape
FROM (SELECT actual, unnest(['Naive', '7-Day MA', '30-Day MA']) AS model, unnest([naive, ma7, ma30]) AS pred
      FROM (FROM ({_CHAIN_BASELINES}) UNION ALL BY NAME SELECT NULL AS dt))
GROUP BY model"""


def baseline_overlay(spark: SparkSession, data: str) -> DataFrame:
    """Return the last 30 days of total sales with the three baseline forecasts."""
    return trailing_days(baselines.baseline_forecasts(read_panel(spark, data)))


BASELINE_OVERLAY_SQL = (
    f"SELECT * FROM ({_CHAIN_BASELINES}) QUALIFY dt >= max(dt) OVER () - 30"
)


def store_baseline_forecasts(spark: SparkSession, data: str) -> DataFrame:
    """Return daily sales per store with the three baseline forecasts."""
    return baselines.baseline_forecasts(read_panel(spark, data), ["store_id"])


STORE_BASELINE_FORECASTS_SQL = _baselines_sql(
    f"SELECT store_id, dt, coalesce(sum(sale_amount), 0) AS actual FROM {sql.PANEL} GROUP BY ALL",
    "PARTITION BY store_id",
)


def best_baseline_per_series(spark: SparkSession, data: str) -> DataFrame:
    """Return the RMSE of the three baselines and the best model for each series."""
    return baselines.best_baseline_per_series(read_panel(spark, data))


BEST_BASELINE_PER_SERIES_SQL = f"""
SELECT *, CASE least(round(rmse_naive, 9), round(rmse_ma7, 9), round(rmse_ma30, 9))
          WHEN round(rmse_naive, 9) THEN 'Naive' WHEN round(rmse_ma7, 9) THEN 'MA7' ELSE 'MA30' END AS best_model
FROM (SELECT store_id, product_id, count(*) AS n_days, {sql.rmse("actual", "naive")} AS rmse_naive,
             {sql.rmse("actual", "ma7")} AS rmse_ma7, {sql.rmse("actual", "ma30")} AS rmse_ma30
      FROM {EVALUABLE_ITEMS} GROUP BY ALL)"""
