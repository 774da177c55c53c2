"""Ingestion jobs: feed validation and sampled snapshot loading."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.functions.missing import replace_nan_with_null
from shelfcast.operators.feed import (
    accepted_rows,
    deduplicate_deliveries,
    rejected_rows,
)
from shelfcast.operators.panel import deduplicate_wide_daily_rows
from shelfcast.operators.sampling import SAMPLE_ROWS, sample_exact
from shelfcast.schema import KEY
from shelfcast.session import run_concurrently
from shelfcast.sources.reports import write_preview
from shelfcast.sources.snapshots import write_snapshot
from shelfcast.sources.tables import write_table


def quarantine(feed: DataFrame, output: str) -> DataFrame:
    """Deduplicate rejected rows, write them unchanged with their ``status``, and return the stored table."""
    return write_table(
        deduplicate_deliveries(rejected_rows(feed)), output, "quarantine"
    )


def validate(feed: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Split a feed into ``accepted`` (with parsed dates) and ``quarantine``, and return both stored tables."""
    accepted, rejected = run_concurrently(
        feed.sparkSession,
        lambda: write_table(
            deduplicate_deliveries(accepted_rows(feed)), output, "accepted"
        ),
        lambda: quarantine(feed, output),
    )
    return accepted, rejected


def load_snapshot(
    feed: DataFrame, output: str, sample_size: int | None = SAMPLE_ROWS
) -> DataFrame:
    """Write a snapshot of the accepted rows (all, or a deterministic sample), plus a preview and a quarantine table."""
    accepted = replace_nan_with_null(accepted_rows(feed), slots=True)
    dedup_keys = ["feed_id"] if "feed_id" in feed.columns else KEY

    def select_rows() -> DataFrame:
        return (
            deduplicate_wide_daily_rows(accepted, dedup_keys)
            if sample_size is None
            else sample_exact(accepted, sample_size, dedup_keys)
        )

    snapshot, *_ = run_concurrently(
        feed.sparkSession,
        lambda: write_snapshot(
            select_rows(), output, "all" if sample_size is None else sample_size
        ),
        lambda: write_preview(accepted, output, *dedup_keys),
        lambda: quarantine(feed, output),
    )
    return snapshot
