"""Streaming jobs whose daily output depends on earlier days: lag features, series state and cumulative metrics.

History is not kept in streaming state. Each micro-batch reads the rows surrounding its updates from the job's table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.missing import replace_nan_with_null
from shelfcast.operators.features import is_warmup, compute_feature_updates
from shelfcast.operators.logs import one_row_per_log_day, with_cumulative_metrics
from shelfcast.operators.panel import deduplicate_daily_rows
from shelfcast.operators.series_state import series_tails, with_tail_state
from shelfcast.schema import (
    BACKTEST_LOG,
    HISTORY_FEATURES,
    KEY,
    KEY_SCHEMA,
    SERIES_KEY,
    TARGET,
)
from shelfcast.session import broadcast_if_small, checkpoint
from shelfcast.streaming.job import StreamJob

_SALES_SCHEMA = {**KEY_SCHEMA, TARGET: "double"}


class LagFeatureStream(StreamJob):
    """Maintain lags and rolling means for each sales row. Late data also updates the features of subsequent rows."""

    layout = _SALES_SCHEMA

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = {
            **_SALES_SCHEMA,
            **dict.fromkeys(HISTORY_FEATURES, "double"),
            "is_warmup": "boolean",
        }
        self.features = self.table("features", schema, KEY)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = checkpoint(
            deduplicate_daily_rows(replace_nan_with_null(batch_df))
        )
        features_df = compute_feature_updates(
            partial(self.features.read, before=batch_id), incoming_df, order=()
        )
        self.features.commit(features_df.withColumn("is_warmup", is_warmup()), batch_id)

    def result(self) -> DataFrame:
        return self.features.read()


class RunningMetricsStream(StreamJob):
    """Maintain cumulative error metrics per backtest run. Late data also updates the metrics of subsequent days."""

    layout = BACKTEST_LOG

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = {
            "run_id": "bigint",
            "dt": "date",
            "y_true": "double",
            "y_pred": "double",
            "n_days": "bigint",
        }
        self.log = self.table(
            "log",
            schema | {"rmse_to_date": "double", "mape_to_date": "double"},
            ["run_id", "dt"],
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        run_key = ["run_id"]
        affected_runs_df = broadcast_if_small(
            batch_df.groupBy(*run_key).agg(F.min("dt").alias("changed_from"))
        )
        existing_df = self.log.read(affected_runs_df.select(*run_key), before=batch_id)
        merged_df = one_row_per_log_day(
            replace_nan_with_null(batch_df).unionByName(
                existing_df, allowMissingColumns=True
            ),
            run_key,
        )
        self.log.commit(
            with_cumulative_metrics(merged_df, run_key)
            .join(affected_runs_df, run_key)
            .filter("dt >= changed_from"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.log.read()


class SeriesStateStream(StreamJob):
    """Maintain next-day lags and rolling means for each series, retaining only its last 30 days."""

    layout = _SALES_SCHEMA

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = {
            **dict.fromkeys(SERIES_KEY, "bigint"),
            "tail": f"array<struct<dt: date, {TARGET}: double>>",
        }
        self.tails = self.table("tails", schema, SERIES_KEY)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.tails.read(
            broadcast_if_small(batch_df.select(*SERIES_KEY).distinct()), before=batch_id
        )
        history_df = replace_nan_with_null(batch_df).unionByName(
            existing_df.select(*SERIES_KEY, F.inline("tail"))
        )
        self.tails.commit(series_tails(deduplicate_daily_rows(history_df)), batch_id)

    def result(self) -> DataFrame:
        return with_tail_state(self.tails.read()).drop("tail")
