"""Queries that produce 14-day forecasts from saved and published models."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.catalog import ModelCatalog
from shelfcast.models.forecast import backtest_by_horizon, recursive_forecast
from shelfcast.plans.forecast import forecast, forecast_stores_by_plan
from shelfcast.plans.refresh import refresh_forecast
from shelfcast.queries import sql
from shelfcast.queries.features import (
    CALENDAR_EXPRS,
    TAIL_HISTORY_EXPRS,
    forecast_state_sql,
)
from shelfcast.queries.saved_models import (
    CURRENT_FOLDER,
    CURRENT_MODEL,
    DEEP_MODEL,
    load_matrix_and_model,
    scored_sql,
)
from shelfcast.schema import HORIZON_DAYS, HOURLY_FEATURES, KEY, REGRESSORS
from shelfcast.session import new_scratch_path
from shelfcast.sources.tables import (
    panel_path,
    read_additive_models,
    read_panel,
    read_panel_feed,
    read_planned_regressors,
)

FIRST_RUN = datetime.datetime(2024, 3, 20, tzinfo=datetime.UTC)


def _forecast_sql(
    model_sql: str = f"'{DEEP_MODEL}'", days_back: int = 0, planned: bool = False
) -> str:
    """Build the SQL for the recursive forecast, unrolled into two CTEs per forecast day."""
    regressor_exprs = ", ".join(
        f"coalesce({sql.nan_to_null(f'plans.{name}')}, state.{name}) AS {name}"
        for name in REGRESSORS
    )
    steps = range(1, HORIZON_DAYS + 1)
    step_ctes = ",".join(
        f"""
        frame_{step} AS MATERIALIZED (
            SELECT {sql.KEY}, {step} AS horizon, plan_id, sales, {CALENDAR_EXPRS}, {TAIL_HISTORY_EXPRS}, {regressor_exprs},
                   {", ".join(HOURLY_FEATURES)}
            FROM (SELECT * EXCLUDE (sales), origin + {step} AS dt FROM day_0) AS state
            JOIN (SELECT store_id, product_id, sales FROM day_{step - 1}) USING (store_id, product_id)
            LEFT JOIN plans USING ({sql.KEY})),
        day_{step} AS MATERIALIZED (
            SELECT * REPLACE (list_append(sales, pred) AS sales) FROM {scored_sql(f"frame_{step}", "FROM chosen")})"""
        for step in steps
    )
    return f"""(
        WITH day_0 AS MATERIALIZED ({forecast_state_sql(days_back)}),
        chosen AS MATERIALIZED (SELECT model_name FROM saved_models WHERE model_name IN ({model_sql})),
        plans AS MATERIALIZED (
            FROM planned_regressors WHERE {planned}
            QUALIFY row_number() OVER (PARTITION BY {sql.KEY} ORDER BY planned_at DESC, plan_id DESC) = 1),
        {step_ctes}
        {" UNION ALL ".join(f"SELECT * FROM day_{step}" for step in steps)})"""


def recursive_item_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every series 14 days ahead, feeding each prediction back as that day's sales."""
    matrix, model = load_matrix_and_model(spark, data_dir)
    forecast_df = recursive_forecast(
        matrix.state(matrix.last_day), model, matrix.last_day
    )
    return forecast_df.select(*KEY, "horizon", "lag_7", "roll_7_mean", "pred")


RECURSIVE_ITEM_FORECAST_SQL = (
    f"SELECT {sql.KEY}, horizon, lag_7, roll_7_mean, pred FROM {_forecast_sql()}"
)


def forecast_next_14_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job and return the 14-day store and chain forecasts, read back from CSV."""
    catalog = ModelCatalog.from_tables(spark, data_dir).in_folder(CURRENT_FOLDER)
    return forecast(
        spark, panel_path(data_dir), catalog, new_scratch_path(spark, "forecast")
    )


FORECAST_NEXT_14_DAYS_SQL = f"""
SELECT dt, store_id, sum(pred) AS pred, sum(sum(pred)) OVER (PARTITION BY dt) AS total_pred
FROM {_forecast_sql(CURRENT_MODEL)} GROUP BY dt, store_id"""


def forecast_with_planned_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each item using planned prices, promotions, holidays and weather instead of carried-forward values."""
    matrix, model = load_matrix_and_model(spark, data_dir)
    plans_df = read_planned_regressors(spark, data_dir)
    forecast_df = recursive_forecast(
        matrix.state(matrix.last_day), model, matrix.last_day, plans=plans_df
    )
    return forecast_df.select(*KEY, "horizon", "plan_id", "discount", "pred")


FORECAST_WITH_PLANNED_REGRESSORS_SQL = f"""
SELECT {sql.KEY}, horizon, plan_id, discount, pred FROM {_forecast_sql(planned=True)}"""


def recursive_backtest_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the recursive forecast over the last 14 days and return error metrics by horizon."""
    matrix, model = load_matrix_and_model(spark, data_dir)
    return backtest_by_horizon(matrix, read_panel(spark, data_dir), model)


RECURSIVE_BACKTEST_BY_HORIZON_SQL = f"""
SELECT horizon, dt, count(*) AS n, sum(y) AS actual, sum(p) AS pred, {sql.rmse("y", "p")} AS rmse,
       {sql.smape("y", "p")} AS smape
FROM (SELECT {sql.KEY}, horizon, pred AS p FROM {_forecast_sql(days_back=HORIZON_DAYS)})
JOIN (SELECT {sql.KEY}, sale_amount AS y FROM {sql.PANEL}) USING ({sql.KEY})
WHERE y IS NOT NULL GROUP BY horizon, dt"""


def refresh_forecast_from_feed(
    spark: SparkSession, data_dir: str, first_run_at: datetime.datetime = FIRST_RUN
) -> DataFrame:
    """Run two nightly refreshes, splitting the feed at ``first_run_at``, and return the published item forecasts."""
    panel_df = read_panel(spark, data_dir)
    feed_df = read_panel_feed(spark, data_dir)
    output_dir = new_scratch_path(spark, "refresh")
    catalog = ModelCatalog.from_tables(spark, data_dir).in_folder(CURRENT_FOLDER)
    received_at = F.col("received_at")
    refresh_forecast(
        panel_df, feed_df.filter(received_at < first_run_at), catalog, output_dir
    )
    return refresh_forecast(
        panel_df, feed_df.filter(received_at >= first_run_at), catalog, output_dir
    )


def additive_planned_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 14 days per store from its published additive model and planned regressors, without refitting."""
    models_df = read_additive_models(spark, data_dir)
    plans_df = read_planned_regressors(spark, data_dir)
    return forecast_stores_by_plan(
        models_df,
        plans_df,
        read_panel(spark, data_dir),
        new_scratch_path(spark, "planned"),
    )


_REGRESSOR_MEANS = (
    f"[{', '.join(f'avg({sql.nan_to_null(name)})' for name in REGRESSORS)}]"
)

ADDITIVE_PLANNED_FORECAST_SQL = f"""
WITH models AS (
    FROM additive_models
    WHERE store_id IS NOT NULL AND start_dt IS NOT NULL AND changepoints IS NOT NULL
      AND len(weekday_effects) = 7 AND len(centers) = 7 AND len(coefficients) = 7
      AND len(list_filter([intercept, slope] || weekday_effects || centers || coefficients
                          || list_transform(changepoints, lambda c: if(c.dt IS NULL, NULL, c.slope_change)),
                          lambda x: x IS NULL OR isnan(x))) = 0
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY published_at DESC, model_id DESC) = 1),
plans AS (
    SELECT store_id, dt AS ds, count(*) AS n, {_REGRESSOR_MEANS} AS planned
    FROM (FROM planned_regressors WHERE product_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY {sql.KEY} ORDER BY planned_at DESC, plan_id DESC) = 1)
    GROUP BY 1, 2),
ends AS (
    SELECT store_id, {_REGRESSOR_MEANS} AS latest
    FROM (FROM {sql.PANEL} QUALIFY dt = max(dt) OVER (PARTITION BY store_id)) GROUP BY 1)
SELECT *, trend + weekly + regressor_effect AS yhat
FROM (SELECT store_id, ds, model_id, coalesce(n, 0) AS n_planned,
             intercept + slope * (ds - start_dt) + coalesce(list_sum(
                 list_transform(changepoints, lambda c: c.slope_change * greatest(ds - c.dt, 0))), 0) AS trend,
             weekday_effects[isodow(ds)] AS weekly,
             list_sum(list_transform(coefficients, lambda c, i:
                 c * (coalesce(planned[i], latest[i], centers[i]) - centers[i]))) AS regressor_effect
      FROM (SELECT *, (SELECT max(dt) FROM demand_panel) + unnest(range(1, 15))::INT AS ds FROM models)
      LEFT JOIN plans USING (store_id, ds) LEFT JOIN ends USING (store_id))"""
