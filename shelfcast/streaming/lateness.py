"""Optional watermarking for streams that need bounded state."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.functions.dates import day_start


def apply_day_watermark(
    stream_df: DataFrame, lateness_days: int | None
) -> tuple[DataFrame, list[str]]:
    """Return the watermarked stream and the event-time columns to add to its state keys so that old state expires.

    Once a row arrives dated more than ``lateness_days`` after a given day, Spark evicts that day's state and drops
    any further rows for it. If ``lateness_days`` is None, no watermark is applied and state never expires.
    """
    if lateness_days is None:
        return stream_df, []
    timestamped_df = stream_df.withColumn("day_start", day_start("dt"))
    return timestamped_df.withWatermark("day_start", f"{lateness_days + 1} days"), [
        "day_start"
    ]
