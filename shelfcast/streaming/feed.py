"""Streaming jobs that consume the daily feed to upsert sales and track the error of published forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.metrics import rmse
from shelfcast.operators.feed import (
    VERSION_ORDER,
    accepted_rows,
    latest_per_key,
    latest_deliveries,
    deduplicate_deliveries,
    rejected_rows,
)
from shelfcast.operators.panel import distinct_days, filter_dates
from shelfcast.operators.published import latest_predictions
from shelfcast.schema import KEY, PANEL_FEED, TARGET
from shelfcast.session import broadcast_if_small, checkpoint, run_concurrently
from shelfcast.streaming.job import StreamJob


class FeedUpsertStream(StreamJob):
    """Upsert the latest accepted record per store, product and date, and quarantine rejected rows.

    Lateness is unbounded, so processed IDs are tracked in a table rather than in streaming state, which would grow
    indefinitely. Each micro-batch reads back only the dates it affects.
    """

    layout = PANEL_FEED

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.sales = self.table(
            "sales", {**PANEL_FEED, "dt": "date", "n_versions": "bigint"}, KEY
        )
        self.seen = self.table(
            "accepted_ids", {"feed_id": "bigint", "dt": "date"}, ["feed_id"]
        )
        self.quarantine = self.table(
            "quarantine", {**PANEL_FEED, "status": "string"}, ["feed_id"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        accepted_df = accepted_rows(batch_df)
        dates = distinct_days(accepted_df)
        new_df = _filter_new_deliveries(
            accepted_df, filter_dates(self.seen.appended(before=batch_id), dates)
        )
        existing_df = filter_dates(self.sales.read(before=batch_id), dates).join(
            new_df, list(KEY), "left_semi"
        )
        versions_df = new_df.withColumn("n_versions", F.lit(1)).unionByName(existing_df)
        merged_df = latest_per_key(
            versions_df.withColumnRenamed("n_versions", "_count"),
            KEY,
            VERSION_ORDER,
            F.sum("_count").alias("n_versions"),
        )
        rejected_df = _filter_new_deliveries(
            rejected_rows(batch_df), self.quarantine.appended(before=batch_id)
        )
        run_concurrently(
            self.spark,
            lambda: self.sales.commit(merged_df, batch_id),
            lambda: self.seen.commit(new_df, batch_id),
            lambda: self.quarantine.commit(rejected_df, batch_id),
        )

    def result(self) -> DataFrame:
        return self.sales.read()


class ForecastErrorStream(StreamJob):
    """Compare incoming sales with published predictions per model, store and date.

    A revision replaces an existing actual/prediction pair, so each micro-batch recomputes the aggregates for its
    store-days from the current sales.
    """

    layout = {name: PANEL_FEED[name] for name in (*VERSION_ORDER, *KEY, TARGET)}

    def __init__(self, spark: SparkSession, output: str, forecasts_df: DataFrame):
        super().__init__(spark, output)
        self.issued = forecasts_df
        self.sales = self.table("sales", {**self.layout, "dt": "date"}, KEY)
        key_schema = {"model_label": "string", "store_id": "bigint", "dt": "date"}
        metrics_schema = {
            "n_items": "bigint",
            "y_true": "double",
            "y_pred": "double",
            "item_rmse": "double",
        }
        self.errors = self.table(
            "errors", key_schema | metrics_schema, list(key_schema)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = checkpoint(latest_deliveries(accepted_rows(batch_df)))
        dates = distinct_days(incoming_df)
        affected_keys_df = broadcast_if_small(
            incoming_df.select("store_id", "dt").distinct()
        )
        existing_df = filter_dates(
            self.sales.read(affected_keys_df, before=batch_id), dates
        ).join(incoming_df, list(KEY), "left_semi")
        self.sales.commit(
            latest_deliveries(incoming_df.unionByName(existing_df)), batch_id
        )
        predictions_df = latest_predictions(
            filter_dates(self.issued, dates).join(
                affected_keys_df, affected_keys_df.columns, "left_semi"
            )
        )
        # Keep null sales in the join so that a store-day with no valid pairs left is upserted with n_items = 0.
        joined_df = filter_dates(self.sales.read(affected_keys_df), dates).join(
            predictions_df, list(KEY)
        )
        errors_df = joined_df.groupBy(*self.errors.keys).agg(
            F.count(TARGET).alias("n_items"),
            F.sum(TARGET).alias("y_true"),
            F.sum(F.when(F.col(TARGET).isNotNull(), F.col("pred"))).alias("y_pred"),
            rmse(TARGET, "pred").alias("item_rmse"),
        )
        self.errors.commit(errors_df, batch_id)

    def result(self) -> DataFrame:
        return self.errors.read().filter(F.col("n_items") > 0)


def _filter_new_deliveries(df: DataFrame, seen_df: DataFrame) -> DataFrame:
    return deduplicate_deliveries(df).join(seen_df, "feed_id", "left_anti")
