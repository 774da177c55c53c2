"""Jobs that incrementally update the panel, feature and published forecast tables.

Each update rewrites only the affected date partitions or rows and is idempotent, so retries and accidental reruns are safe.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.missing import replace_nan_with_null
from shelfcast.operators.features import (
    build_features,
    compute_feature_updates,
    summarise_hours,
    with_calendar_features,
)
from shelfcast.operators.feed import (
    accepted_rows,
    with_delivery_metadata,
    upsert_deliveries,
    latest_deliveries,
    rejected_rows,
)
from shelfcast.operators.panel import distinct_days, deduplicate_wide_daily_rows
from shelfcast.operators.published import latest_two_predictions
from shelfcast.schema import FEATURE_TABLE, KEY
from shelfcast.session import checkpoint, run_concurrently
from shelfcast.sources.change_log import ChangeLog
from shelfcast.sources.day_table import DayTable
from shelfcast.sources.tables import append_new_rows, write_by_day


def store_panel(panel: DataFrame, path: str) -> DataFrame:
    """Deduplicate the panel, replace NaN with null, write it as plain Parquet by day, and return the stored table."""
    cleaned = replace_nan_with_null(deduplicate_wide_daily_rows(panel), slots=True)
    write_by_day(cleaned, path)
    return panel.sparkSession.read.schema(cleaned.schema).parquet(path)


def create_panel_table(panel: DataFrame, table: DayTable) -> None:
    """Create a panel table with the delivery metadata needed for upserts."""
    table.replace_days(with_delivery_metadata(deduplicate_wide_daily_rows(panel)))


def merge_feed(feed: DataFrame, table: DayTable, quarantine_path: str) -> None:
    """Upsert a feed's new days, backfills and corrections into a panel table, and quarantine its rejected rows."""
    accepted = accepted_rows(feed)
    run_concurrently(
        feed.sparkSession,
        lambda: table.replace_days(
            upsert_deliveries(table.read(distinct_days(accepted)), accepted)
        ),
        lambda: append_new_rows(rejected_rows(feed), quarantine_path, "feed_id"),
    )


def feature_table(spark: SparkSession, path: str) -> ChangeLog:
    """Return the feature table at ``path``. Updates write only the changed rows."""
    return ChangeLog(spark, path, FEATURE_TABLE, KEY)


def create_feature_table(panel: DataFrame, table: ChangeLog) -> None:
    """Create a feature table with the delivery metadata needed for upserts."""
    table.commit(with_delivery_metadata(build_features(panel)), 0)


def update_feature_table(
    feed: DataFrame, table: ChangeLog, batch_id: int | None = None
) -> DataFrame:
    """Incrementally update a feature table from a feed. The result matches a full rebuild from the merged panel.

    Returns the rows written. They are committed as the table's next batch, unless a stream supplies ``batch_id``.
    """
    batch_id = table.next_batch() if batch_id is None else batch_id
    incoming = with_calendar_features(summarise_hours(accepted_rows(feed)))
    changes = latest_deliveries(
        incoming.select(*(name for name in FEATURE_TABLE if name in incoming.columns))
    )
    return table.commit(
        compute_feature_updates(
            partial(table.read, before=batch_id), checkpoint(changes)
        ),
        batch_id,
    )


def publish_forecasts(runs: DataFrame, table: DayTable) -> None:
    """Merge forecast runs into the table of each model's latest predictions. Runs may arrive out of order."""
    existing = table.read(distinct_days(runs)) if table.exists() else None
    table.replace_days(latest_two_predictions(runs, existing))
