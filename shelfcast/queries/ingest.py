"""Queries that ingest the feed and store the panel."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import feed
from shelfcast.operators.panel import filter_date_range
from shelfcast.plans import ingest, maintain
from shelfcast.queries import sql
from shelfcast.schema import KEY, REGRESSORS, TARGET
from shelfcast.session import new_scratch_path
from shelfcast.sources import reports
from shelfcast.sources.day_table import DayTable
from shelfcast.sources.tables import read_panel, read_panel_feed

FEBRUARY = (datetime.date(2024, 2, 1), datetime.date(2024, 2, 29))


def validate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's parsed date and validation status, read back from the accepted and quarantine tables."""
    accepted_df, rejected_df = ingest.validate(
        read_panel_feed(spark, data_dir), new_scratch_path(spark, "validate")
    )
    columns = ["feed_id", *KEY, "status"]
    accepted_df = accepted_df.withColumn("status", F.lit(feed.ACCEPTED))
    return accepted_df.select(*columns).union(
        feed.with_parsed_dates(rejected_df).select(*columns)
    )


_PARSED_FEED = f"""(
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(dt, ' *\\d{{4}}-\\d\\d-\\d\\d([ T]([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d)? *')
              AND trim(dt) NOT LIKE '0000%'
             THEN try_cast(trim(dt)[:10] AS DATE) END AS dt)
    FROM (SELECT {sql.MEASURES_WITHOUT_NAN} FROM panel_feed))"""
ACCEPTED_ROWS = f"(FROM {_PARSED_FEED} WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND dt IS NOT NULL)"
LATEST_FEED_ROWS = f"""(
    FROM {ACCEPTED_ROWS}
    QUALIFY row_number() OVER (PARTITION BY {sql.KEY} ORDER BY received_at DESC, feed_id DESC) = 1)"""

VALIDATE_FEED_SQL = f"""
SELECT DISTINCT feed_id, {sql.KEY},
       CASE WHEN store_id IS NULL THEN 'no_store' WHEN product_id IS NULL THEN 'no_product'
            WHEN dt IS NULL THEN 'bad_date' ELSE 'ok' END AS status
FROM {_PARSED_FEED}"""


def load_source_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load job and read back its reproducible snapshot of 200,000 accepted feed rows."""
    snapshot_df = ingest.load_snapshot(
        read_panel_feed(spark, data_dir), new_scratch_path(spark, "load")
    )
    return snapshot_df.select("feed_id", *KEY, "first_category_id", TARGET, *REGRESSORS)


def write_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV preview of the ten accepted feed rows with the lowest IDs and read it back."""
    accepted_df = feed.accepted_rows(read_panel_feed(spark, data_dir))
    preview_df = reports.write_preview(
        accepted_df, new_scratch_path(spark, "preview"), "feed_id"
    )
    return preview_df.select(
        "feed_id", *KEY, TARGET, F.json_array_length("hours_sale").alias("n_slots")
    )


WRITE_PREVIEW_SQL = f"""
SELECT DISTINCT feed_id, {sql.KEY}, sale_amount, len(hours_sale)::INT AS n_slots
FROM {ACCEPTED_ROWS} ORDER BY feed_id LIMIT 10"""


def upsert_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored panel and return each row with the ``action`` applied to it."""
    output_dir = new_scratch_path(spark, "upsert")
    table = DayTable(spark, f"{output_dir}/panel")
    maintain.create_panel_table(read_panel(spark, data_dir), table)
    maintain.merge_feed(
        read_panel_feed(spark, data_dir), table, f"{output_dir}/quarantine"
    )
    return table.read().select(*KEY, TARGET, "discount", "feed_id", "action")


UPSERT_PANEL_SQL = f"""
SELECT {sql.KEY},
       if(feed_id IS NULL, stored.sale_amount, delivered.sale_amount) AS sale_amount,
       if(feed_id IS NULL, stored.discount, delivered.discount) AS discount,
       feed_id,
       CASE WHEN feed_id IS NULL THEN 'kept' WHEN stored.dt IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM {sql.PANEL} AS stored FULL JOIN {LATEST_FEED_ROWS} AS delivered USING ({sql.KEY})"""


def append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all panel rows with the accepted feed rows, without deduplicating."""
    combined_df = feed.append_history(
        read_panel(spark, data_dir),
        feed.accepted_rows(read_panel_feed(spark, data_dir)),
    )
    return combined_df.select(*KEY, TARGET, "discount", "feed_id", "note", "source")


APPEND_HISTORY_SQL = f"""
SELECT {sql.KEY}, sale_amount, discount, feed_id, note, source
FROM (SELECT *, 'history' AS source FROM {sql.STORED_PANEL}
      UNION ALL BY NAME SELECT *, 'feed' AS source FROM {ACCEPTED_ROWS})"""


def store_and_scan_panel(
    spark: SparkSession, data_dir: str, date_range: tuple[datetime.date, ...] = FEBRUARY
) -> DataFrame:
    """Write the panel partitioned by day and read back the rows in ``date_range``."""
    stored_df = maintain.store_panel(
        read_panel(spark, data_dir), new_scratch_path(spark, "panel")
    )
    n_slots = F.array_size("hours_sale")
    n_null_slots = n_slots - F.array_size(F.array_compact("hours_sale"))
    return filter_date_range(stored_df, *date_range).select(
        *KEY,
        TARGET,
        *REGRESSORS,
        n_slots.alias("n_slots"),
        n_null_slots.alias("n_null_slots"),
    )


STORE_AND_SCAN_PANEL_SQL = f"""
SELECT {sql.KEY}, sale_amount, {sql.REGRESSOR_LIST}, len(hours_sale)::INT AS n_slots,
       len(list_filter(hours_sale, lambda slot: slot IS NULL OR isnan(slot)))::INT AS n_null_slots
FROM {sql.PANEL} WHERE dt BETWEEN '2024-02-01' AND '2024-02-29'"""
