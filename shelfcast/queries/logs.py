"""Queries over backtest logs and the CSV reports that contain them."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import logs
from shelfcast.plans import dashboard
from shelfcast.queries import sql
from shelfcast.session import new_scratch_path
from shelfcast.sources.tables import read_backtest_log, read_report_bodies

LATE_FEBRUARY = (datetime.date(2024, 2, 15), datetime.date(2024, 2, 29))

_RUN_KEY = ["run_id"]
_IN_RANGE = "dt BETWEEN '2024-02-15' AND '2024-02-29'"
_CUMULATIVE_METRIC_EXPRS = f"""
    {sql.rmse("y_true", "y_pred", "OVER so_far")} AS rmse_to_date,
    {sql.mape("y_true", "y_pred", "OVER so_far")} AS mape_to_date"""


def cumulative_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative error metrics for every logged day of each backtest run."""
    return logs.with_cumulative_metrics(
        logs.one_row_per_log_day(read_backtest_log(spark, data_dir), _RUN_KEY), _RUN_KEY
    )


CUMULATIVE_METRICS_SQL = f"""
SELECT run_id, dt, y_true, y_pred, count(y_true + y_pred) OVER so_far AS n_days, {_CUMULATIVE_METRIC_EXPRS}
FROM (SELECT DISTINCT {sql.select_nan_as_null("y_true", "y_pred")} FROM backtest_log)
WINDOW so_far AS (PARTITION BY run_id ORDER BY dt)"""


def recent_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ten logged days of each backtest run, with error metrics accumulated since the run started."""
    return logs.recent_steps(cumulative_metrics(spark, data_dir), _RUN_KEY).selectExpr(
        "run_id",
        "dt",
        "step",
        "y_true AS actual",
        "y_pred AS predicted",
        "rmse_to_date",
        "mape_to_date",
    )


RECENT_STEPS_SQL = f"""
SELECT run_id, dt, row_number() OVER (PARTITION BY run_id ORDER BY dt)::INT AS step, y_true AS actual,
       y_pred AS predicted, rmse_to_date, mape_to_date
FROM (FROM ({CUMULATIVE_METRICS_SQL}) QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY dt DESC) <= 10)"""


def metrics_as_of(
    spark: SparkSession,
    data_dir: str,
    date_range: tuple[datetime.date, ...] = LATE_FEBRUARY,
) -> DataFrame:
    """Return each backtest run's cumulative error metrics as of its last logged day in ``date_range``."""
    return logs.metrics_as_of(
        logs.one_row_per_log_day(read_backtest_log(spark, data_dir), _RUN_KEY),
        _RUN_KEY,
        *date_range,
    )


METRICS_AS_OF_SQL = f"""
SELECT run_id, dt AS as_of_dt, n_days, rmse_to_date, mape_to_date
FROM ({CUMULATIVE_METRICS_SQL}) WHERE {_IN_RANGE} QUALIFY dt = max(dt) OVER (PARTITION BY run_id)"""


def read_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the latest version of each CSV report into typed rows, flagging malformed lines."""
    return dashboard.read_reports(
        read_report_bodies(spark, data_dir), new_scratch_path(spark, "reports")
    )


READ_REPORT_FILES_SQL = r"""
WITH newest AS (
    SELECT file_path, regexp_split_to_array(if(body[1] = chr(65279), body[2:], body), '\r?\n') AS texts
    FROM report_files QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC, file_id DESC) = 1),
split AS (
    SELECT *, CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN list_transform(
                  regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                  lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)) END AS fields
    FROM (SELECT file_path, unnest(texts) AS text, generate_subscripts(texts, 1)::INT AS line_no FROM newest)),
picked AS (
    SELECT file_path, line_no, len(fields) = len(header) AS complete, fields[list_position(header, 'dt')] AS day,
           [fields[list_position(header, 'y_true')], fields[list_position(header, 'y_pred')]] AS numbers,
           list_sort(list_filter(header, lambda name: name IN ('dt', 'y_true', 'y_pred'))) AS names
    FROM split JOIN (SELECT file_path, fields AS header FROM split WHERE line_no = 1) USING (file_path)
    WHERE line_no > 1 AND text <> '')
SELECT file_path, line_no,
       coalesce(complete AND names = ['dt', 'y_pred', 'y_true']
           AND regexp_full_match(day, '\d{4}-\d\d-\d\d') AND year(try_cast(day AS DATE)) > 0
           AND list_bool_and(list_transform(numbers, lambda number: number = ''
               OR regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  AND coalesce(isfinite(try_cast(number AS DOUBLE)), false))), false) AS ok,
       if(ok, try_cast(day AS DATE), NULL) AS dt,
       if(ok, try_cast(numbers[1] AS DOUBLE), NULL) AS y_true, if(ok, try_cast(numbers[2] AS DOUBLE), NULL) AS y_pred
FROM picked"""


def dashboard_backtest_view(
    spark: SparkSession,
    data_dir: str,
    date_range: tuple[datetime.date, ...] = LATE_FEBRUARY,
) -> DataFrame:
    """Build the dashboard's backtest page for ``date_range``, with metrics accumulated from each CSV log's start."""
    return dashboard.backtest_page(
        read_report_bodies(spark, data_dir),
        new_scratch_path(spark, "dashboard"),
        *date_range,
    )


DASHBOARD_BACKTEST_VIEW_SQL = f"""
SELECT file_path, dt, y_true, y_pred, {_CUMULATIVE_METRIC_EXPRS}
FROM (FROM ({READ_REPORT_FILES_SQL}) WHERE ok QUALIFY line_no = max(line_no) OVER (PARTITION BY file_path, dt))
WINDOW so_far AS (PARTITION BY file_path ORDER BY dt)
QUALIFY {_IN_RANGE}"""
