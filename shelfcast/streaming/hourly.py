"""Streaming jobs for hourly point-of-sale readings: daily panel rows and store errors of a previous-day baseline."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import epoch_hour_to_date, hour_start
from shelfcast.functions.missing import replace_nan_with_null
from shelfcast.operators.panel import distinct_days, filter_dates
from shelfcast.operators.readings import (
    READING_ORDER,
    pivot_readings_to_daily,
    hourly_store_errors,
    valid_readings,
    latest_readings,
    with_day_summary,
)
from shelfcast.schema import HOURLY_FEED, KEY, KEY_SCHEMA
from shelfcast.session import broadcast_if_small, checkpoint
from shelfcast.streaming.job import StreamJob
from shelfcast.streaming.lateness import apply_day_watermark

# An hour's sales are the actual for that hour and the prediction for the same hour on the next day.
# Each of those errors then stays in the rolling window for 24 hours.
_REACH_DAYS = 2


class HourlyToDailyStream(StreamJob):
    """Aggregate hourly readings into daily panel rows with 24-element arrays, updating them as readings arrive.

    Lateness is unbounded by default. Set ``lateness_days`` to finalize older days and evict their state.
    """

    layout = HOURLY_FEED

    def __init__(
        self, spark: SparkSession, output: str, lateness_days: int | None = None
    ):
        super().__init__(spark, output)
        self.lateness_days = lateness_days
        schema = {
            **KEY_SCHEMA,
            "n_hours": "int",
            "hours_sale": "array<double>",
            "hours_stock_status": "array<int>",
        }
        self.days = self.table("days", schema, KEY)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return pivot_readings_to_daily(
            *apply_day_watermark(
                valid_readings(replace_nan_with_null(stream_df)), self.lateness_days
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.commit(batch_df, batch_id)

    def result(self) -> DataFrame:
        return with_day_summary(self.days.read())


class HourlyErrorStream(StreamJob):
    """Compare each store's hourly sales with the same hour on the previous day and track rolling 24-hour errors.

    A revised reading replaces an earlier one, so each micro-batch recomputes the aggregates for the surrounding days.
    """

    layout = HOURLY_FEED

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        reading_schema = {
            name: HOURLY_FEED[name] for name in (*READING_ORDER, "hour_sale")
        }
        self.readings = self.table(
            "readings",
            {**KEY_SCHEMA, "hour": "bigint", **reading_schema},
            [*KEY, "hour"],
        )
        key_schema = {"store_id": "bigint", "hour_start": "timestamp"}
        metrics_schema = {
            "y_true": "double",
            "y_pred": "double",
            "n_hours": "int",
            "rmse_24h": "double",
            "mape_24h": "double",
        }
        self.errors = self.table(
            "errors", key_schema | metrics_schema, list(key_schema)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = checkpoint(
            latest_readings(
                valid_readings(replace_nan_with_null(batch_df.drop("stock_status")))
            )
        )
        dates = distinct_days(incoming_df)
        stores_df = broadcast_if_small(incoming_df.select("store_id").distinct())
        existing_df = filter_dates(
            self.readings.read(stores_df, before=batch_id), dates
        )
        existing_df = existing_df.join(incoming_df, self.readings.keys, "left_semi")
        upserted_df = self.readings.commit(
            latest_readings(incoming_df.unionByName(existing_df)), batch_id
        )
        offsets = [
            datetime.timedelta(offset)
            for offset in range(-_REACH_DAYS, _REACH_DAYS + 1)
        ]
        window_readings_df = filter_dates(
            self.readings.read(stores_df),
            {date + offset for date in dates for offset in offsets},
        )
        errors_df = hourly_store_errors(window_readings_df).withColumns(
            {
                "dt": epoch_hour_to_date(F.col("hour")),
                "hour_start": hour_start(F.col("hour")),
            }
        )
        affected_keys_df = upserted_df.select(
            "store_id",
            F.explode(F.sequence("dt", F.date_add("dt", _REACH_DAYS))).alias("dt"),
        )
        self.errors.commit(
            errors_df.join(
                affected_keys_df.distinct(), affected_keys_df.columns, "left_semi"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.errors.read()
