"""Sales feed ingestion: validation, deduplication and upserts into the history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_feed_date
from shelfcast.functions.missing import replace_nan_with_null
from shelfcast.operators.panel import split_unique_and_duplicates
from shelfcast.schema import KEY

ACCEPTED = "ok"
VERSION_ORDER = ("received_at", "feed_id")


def deduplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Deduplicate by ``feed_id``, or by all columns if the feed has no id column."""
    return (
        feed.dropDuplicates(["feed_id"])
        if "feed_id" in feed.columns
        else feed.distinct()
    )


def with_validation_status(feed: DataFrame) -> DataFrame:
    """Add ``status``: ``ok``, or the first failed check of store, product and date. Measures are not validated."""
    status = (
        F.when(F.col("store_id").isNull(), "no_store")
        .when(F.col("product_id").isNull(), "no_product")
        .when(parse_feed_date("dt").isNull(), "bad_date")
        .otherwise(ACCEPTED)
    )
    return feed.withColumn("status", status)


def with_parsed_dates(feed: DataFrame) -> DataFrame:
    """Parse the ``dt`` string as a date; unparseable values become null."""
    return feed.withColumn("dt", parse_feed_date("dt"))


def accepted_rows(feed: DataFrame) -> DataFrame:
    """Return the valid rows, with ``dt`` parsed and NaN replaced with null."""
    return replace_nan_with_null(with_parsed_dates(feed).dropna(subset=list(KEY)))


def rejected_rows(feed: DataFrame) -> DataFrame:
    """Return the invalid rows unchanged, with their validation ``status``."""
    return with_validation_status(feed).filter(F.col("status") != ACCEPTED)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest full row by ``order`` for each key, plus ``extra_aggs`` computed over all of the key's rows.

    This uses an aggregate rather than a ranking window, so it supports streaming and skewed keys are partially
    aggregated before the shuffle.
    """
    values = F.struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order)).alias("_winner"), *extra_aggs
    )
    return latest.select(*keys, "_winner.*", *latest.columns[len(keys) + 1 :])


def latest_deliveries(accepted: DataFrame) -> DataFrame:
    """Return the most recently received delivery for each store, product and day, breaking ties by highest id."""
    return latest_per_key(accepted, KEY, VERSION_ORDER)


def append_history(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union two tables by column name without deduplicating; ``source`` records each row's origin."""
    return history.withColumn("source", F.lit("history")).unionByName(
        incoming.withColumn("source", F.lit("feed")), allowMissingColumns=True
    )


def with_delivery_metadata(panel: DataFrame) -> DataFrame:
    """Add the delivery metadata columns required by :func:`upsert_deliveries`."""
    return panel.withColumns(
        {
            "feed_id": F.lit(None).cast("bigint"),
            "received_at": F.lit(None).cast("timestamp"),
            "action": F.lit("kept"),
        }
    )


def upsert_deliveries(existing: DataFrame, accepted: DataFrame) -> DataFrame:
    """Upsert the latest delivery for each key into the existing rows.

    Stored rows retain their delivery id and arrival time, so a replayed or stale feed is a no-op.
    ``action`` is relative to the initial load: ``kept``, ``updated`` or ``inserted``. Only keys with
    multiple rows are sorted to find the latest; all other rows pass straight through.
    """
    incoming = accepted.withColumn("action", F.lit("inserted"))
    candidates = existing.unionByName(incoming, allowMissingColumns=True).select(
        *existing.columns
    )
    unique, duplicates = split_unique_and_duplicates(candidates, KEY)
    is_new = F.col("action") == "inserted"
    latest = latest_per_key(
        duplicates, KEY, VERSION_ORDER, F.bool_and(is_new).alias("_is_new")
    )
    merged = unique.withColumn("_is_new", is_new).unionByName(latest)
    action = (
        F.when(F.col("_is_new"), "inserted")
        .when(F.col("feed_id").isNull(), "kept")
        .otherwise("updated")
    )
    return merged.withColumn("action", action).select(*existing.columns)
