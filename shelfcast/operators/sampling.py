"""Uniform samples of an exact size.

Each key is hashed with a seed, and the keys with the lowest hashes are selected. The sample therefore depends only on
the set of keys, not on row order, duplicates or file layout.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.ordering import with_row_number
from shelfcast.operators.panel import deduplicate_daily_rows
from shelfcast.schema import KEY, SEED, SERIES_KEY, TARGET
from shelfcast.session import checkpoint

SAMPLE_ROWS = 200_000
SCATTER_POINTS = 10_000


def sample_exact(
    df: DataFrame, size: int = SAMPLE_ROWS, keys: Sequence[str] = KEY, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` distinct keys, or all keys if there are fewer, returning one row per key.

    Rows are filtered by a hash threshold during the scan. The threshold is raised until enough keys pass, which
    requires a retry only if most rows are duplicates.
    """
    key_hash = _sampling_hash(keys, seed)
    threshold = (2 * size + 100) / max(df.count(), 1)
    while (
        threshold < 1
        and df.filter(key_hash <= threshold).select(*keys).distinct().count() < size
    ):
        threshold *= 4
    candidates = df.filter(key_hash <= threshold).dropDuplicates(list(keys))
    return (
        with_row_number(candidates, "_draw", [key_hash, *keys])
        .filter(F.col("_draw") <= size)
        .drop("_draw")
    )


def sample_pairs(
    panel: DataFrame, column: str = "avg_temperature", size: int = SCATTER_POINTS
) -> DataFrame:
    """Sample points for a scatter plot of sales against ``column``."""
    return sample_exact(panel.select(*KEY, column, TARGET), size)


def sample_whole_series(
    panel: DataFrame, downsample_factor: int = 20, seed: int = SEED
) -> DataFrame:
    """Sample one in ``downsample_factor`` whole series, rounded up. Unlike row sampling, this keeps lags meaningful."""
    series = checkpoint(panel.select(*SERIES_KEY).distinct())
    sampled_series = sample_exact(
        series, math.ceil(series.count() / downsample_factor), SERIES_KEY, seed
    )
    # Sampled series have the lowest sort keys, so filtering the scan by their maximum avoids a join.
    sort_key = F.struct(_sampling_hash(SERIES_KEY, seed).alias("ticket"), *SERIES_KEY)
    return deduplicate_daily_rows(
        panel.filter(sort_key <= sampled_series.select(F.max(sort_key)).scalar())
    )


def _sampling_hash(keys: Sequence[str], seed: int) -> Column:
    """Return a seeded hash of ``keys``, scaled to [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / 2.0**53
