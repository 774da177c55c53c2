"""The nightly job: merge incoming sales into the stored panel, forecast from its latest date, and publish."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.models.catalog import ModelCatalog
from shelfcast.operators.feed import VERSION_ORDER
from shelfcast.operators.panel import distinct_days
from shelfcast.plans.forecast import forecast_items, publish_totals
from shelfcast.plans.maintain import create_panel_table, merge_feed
from shelfcast.schema import HORIZON_DAYS, KEY
from shelfcast.session import checkpoint
from shelfcast.sources.day_table import DayTable
from shelfcast.sources.snapshots import write_snapshot


def refresh_forecast(
    panel: DataFrame,
    feed: DataFrame,
    catalog: ModelCatalog,
    output: str,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Run one refresh and return the table of published item predictions. Only the first run reads ``panel``.

    Each prediction includes its ``origin_dt`` and the ``previous_pred`` it replaced. The run ID is a hash of the
    feed IDs, so retries and accidental reruns are idempotent. Every output is written as a new
    version, so the last good panel and forecast stay readable throughout.
    """
    spark = feed.sparkSession
    panel_table = DayTable(spark, f"{output}/panel")
    forecast_table = DayTable(spark, f"{output}/item_forecasts")
    if not panel_table.exists():
        create_panel_table(panel, panel_table)
    merge_feed(feed, panel_table, f"{output}/panel_quarantine")
    merged = write_snapshot(
        panel_table.read().drop("action", *VERSION_ORDER), output, "merged"
    )

    run_id = (
        feed.select("feed_id")
        .distinct()
        .agg(F.bit_xor(F.xxhash64("feed_id")))
        .first()[0]
        or 0
    )
    preds = forecast_items(merged, catalog, horizon).withColumn(
        "run", F.lit(run_id).cast("bigint")
    )
    preds = checkpoint(
        preds.select(
            *KEY, F.date_sub("dt", "horizon").alias("origin_dt"), "pred", "run"
        )
    )
    preds = preds.withColumn("previous_pred", F.lit(None).cast("double"))
    forecast_table.replace_days(
        _upsert_predictions(preds, forecast_table.read(distinct_days(preds)))
        if forecast_table.exists()
        else preds
    )
    publish_totals(preds, output)
    return forecast_table.read().select(*KEY, "origin_dt", "pred", "previous_pred")


def _upsert_predictions(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Upsert predictions by key, recording each replaced value in ``previous_pred`` unless it came from the same run."""
    old_values = existing.select(
        *KEY, F.struct("run", "pred", "previous_pred").alias("old")
    )
    old = F.col("old")
    previous_pred = F.when(old["run"] == F.col("run"), old["previous_pred"]).otherwise(
        old["pred"]
    )
    upserted = (
        updates.join(old_values, list(KEY), "left")
        .withColumn("previous_pred", previous_pred)
        .drop("old")
    )
    return upserted.unionByName(existing.join(updates, list(KEY), "left_anti"))
