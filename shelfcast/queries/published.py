"""Queries that store, evaluate and aggregate published forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import accuracy, published
from shelfcast.plans import maintain
from shelfcast.plans.explore import rank_issued_forecasts
from shelfcast.plans.forecast import export_issued
from shelfcast.queries import sql
from shelfcast.queries.baselines import (
    UNPIVOT_BASELINES,
    BASELINE_SCORES,
    EVALUABLE_ITEMS,
)
from shelfcast.queries.explore import DAILY_TOTALS_SQL
from shelfcast.queries.features import LATEST_PER_SERIES_SQL
from shelfcast.session import new_scratch_path
from shelfcast.sources.day_table import DayTable
from shelfcast.sources.tables import panel_path, read_issued_forecasts, read_panel

_LATEST_RUNS = f"(FROM {sql.ISSUED} QUALIFY origin_dt = max(origin_dt) OVER (PARTITION BY model_label))"


def publish_latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each model's latest and previous predictions per series and day, and read the table back."""
    table = DayTable(spark, new_scratch_path(spark, "forecasts"))
    maintain.publish_forecasts(read_issued_forecasts(spark, data_dir), table)
    return table.read().select(
        *published.FORECAST_KEY, "origin_dt", "pred", "previous_pred"
    )


PUBLISH_LATEST_FORECASTS_SQL = f"""
SELECT model_label, {sql.KEY}, origin_dt, pred, lead(pred) OVER runs AS previous_pred
FROM {sql.ISSUED} WHERE pred IS NOT NULL
WINDOW runs AS (PARTITION BY model_label, {sql.KEY} ORDER BY origin_dt DESC)
QUALIFY row_number() OVER runs = 1"""

LATEST_FORECASTS = f"({PUBLISH_LATEST_FORECASTS_SQL})"
_FORECASTS_WITH_ACTUALS = f"(FROM {LATEST_FORECASTS} JOIN {sql.PANEL} USING ({sql.KEY}) WHERE sale_amount IS NOT NULL)"


def export_history_and_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily sales and the champion model's latest forecast to CSV, then read both back and union them."""
    return export_issued(
        spark,
        panel_path(data_dir),
        read_issued_forecasts(spark, data_dir),
        new_scratch_path(spark, "export"),
    )


EXPORT_HISTORY_AND_FORECAST_SQL = f"""
SELECT dt, actual, NULL::DOUBLE AS pred, 'History' AS "set" FROM ({DAILY_TOTALS_SQL})
UNION ALL
SELECT dt, NULL, coalesce(sum(pred), 0), 'Forecast' FROM {_LATEST_RUNS} WHERE model_label = 'champion' GROUP BY dt"""


def align_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each model's daily predicted totals to the daily sales of the series it covers."""
    return accuracy.align_daily(
        read_issued_forecasts(spark, data_dir), read_panel(spark, data_dir)
    )


ALIGN_DAILY_SQL = f"""
SELECT model_label, dt, actual, pred, n_actual, n_pred
FROM (SELECT model_label, dt, sum(pred) AS pred, count(*) AS n_pred FROM {LATEST_FORECASTS} GROUP BY ALL)
JOIN (SELECT model_label, dt, coalesce(sum(sale_amount), 0) AS actual, count(*) AS n_actual
      FROM {sql.PANEL}
      JOIN (SELECT DISTINCT model_label, store_id, product_id FROM {LATEST_FORECASTS}) USING (store_id, product_id)
      GROUP BY ALL)
USING (model_label, dt)"""


def forecast_row_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item-level error metrics across all published runs, by model and horizon."""
    return accuracy.scores_by_horizon(
        read_issued_forecasts(spark, data_dir), read_panel(spark, data_dir)
    )


ITEM_SCORES = f"""
    count(*) AS n, {sql.rmse("sale_amount", "pred")} AS rmse,
    {sql.mape("sale_amount", "pred", floor=sql.EPSILON)} AS mape, {sql.mape("sale_amount", "pred")} AS mape_safe,
    {sql.smape("sale_amount", "pred")} AS smape"""

FORECAST_ROW_SCORES_SQL = f"""
SELECT model_label, (dt - origin_dt)::INT AS horizon, {ITEM_SCORES}
FROM {sql.ISSUED} JOIN {sql.PANEL} USING ({sql.KEY}) WHERE pred + sale_amount IS NOT NULL GROUP BY 1, 2"""


def forecast_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank published models and the three baselines by their error on daily totals."""
    issued_df = read_issued_forecasts(spark, data_dir)
    panel_df = read_panel(spark, data_dir)
    return rank_issued_forecasts(
        issued_df, panel_df, new_scratch_path(spark, "leaderboard")
    )


_RANK = (
    "row_number() OVER (ORDER BY round(rmse, 6) NULLS LAST, kind, model)::INT AS rank"
)

FORECAST_LEADERBOARD_SQL = f"""
SELECT *, {_RANK}
FROM (SELECT 'baseline' AS kind, * FROM ({BASELINE_SCORES})
      UNION ALL
      SELECT 'issued', model_label, count(*), {sql.errors("y", "p")}
      FROM (SELECT model_label, dt, sum(sale_amount) AS y, sum(pred) AS p FROM {_FORECASTS_WITH_ACTUALS} GROUP BY ALL)
      GROUP BY model_label)"""


def common_support_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank published models and baselines on only the items and days that all of them cover."""
    return accuracy.common_support_leaderboard(
        read_issued_forecasts(spark, data_dir), read_panel(spark, data_dir)
    )


COMMON_SUPPORT_LEADERBOARD_SQL = f"""
WITH shared AS (
    FROM {EVALUABLE_ITEMS}
    SEMI JOIN (SELECT {sql.KEY} FROM {LATEST_FORECASTS} GROUP BY ALL
               HAVING count(*) = (SELECT count(DISTINCT model_label) FROM {LATEST_FORECASTS})) USING ({sql.KEY})),
contenders AS (
    SELECT 'baseline' AS kind, {UNPIVOT_BASELINES}, dt, actual FROM shared
    UNION ALL SELECT 'issued', model_label, pred, dt, actual FROM shared JOIN {LATEST_FORECASTS} USING ({sql.KEY}))
SELECT *, {_RANK}
FROM (SELECT kind, model, sum(n)::BIGINT AS n_rows, count(*) AS n_days, {sql.errors("y", "p")}
      FROM (SELECT kind, model, dt, count(*) AS n, sum(actual) AS y, sum(pred) AS p FROM contenders GROUP BY ALL)
      GROUP BY 1, 2)"""


def store_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error on per-store daily totals, ranking stores from worst to best."""
    return accuracy.store_accuracy(
        read_issued_forecasts(spark, data_dir), read_panel(spark, data_dir)
    )


STORE_FORECAST_ACCURACY_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY model_label ORDER BY round(rmse, 6) DESC, store_id)::INT AS worst_rank
FROM (SELECT model_label, store_id, count(*) AS n_days, {sql.errors("y", "p")}
      FROM (SELECT model_label, store_id, dt, sum(sale_amount) AS y, sum(pred) AS p FROM {_FORECASTS_WITH_ACTUALS} GROUP BY ALL)
      GROUP BY 1, 2)"""


def forecast_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each model's latest forecast at the chain, city, store and category levels."""
    return published.drilldown(
        published.newest_runs(read_issued_forecasts(spark, data_dir)),
        read_panel(spark, data_dir),
    )


FORECAST_DRILLDOWN_SQL = f"""
SELECT model_label, dt, level, coalesce(id, 'unknown') AS member, count(*) AS n_series, sum(pred) AS pred
FROM (SELECT model_label, run.dt, pred, unnest(['total', 'city', 'store', 'category']) AS level,
             unnest(['all', city_id::TEXT, store_id::TEXT, first_category_id::TEXT]) AS id
      FROM {_LATEST_RUNS} AS run LEFT JOIN ({LATEST_PER_SERIES_SQL}) USING (store_id, product_id)
      WHERE pred IS NOT NULL)
GROUP BY 1, 2, 3, 4"""
