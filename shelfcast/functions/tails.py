"""Next-day lag and rolling-mean features from a series' tail: an array of its most recent sales, newest first."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.schema import LAGS, MEAN_WINDOWS


def tail_features(tail: Column) -> dict[str, Column]:
    """Return the four lag and rolling-mean features. A lag longer than the tail falls back to the latest value."""
    lags = {
        f"lag_{lag}": F.get(
            tail, F.when(F.array_size(tail) >= lag, lag - 1).otherwise(0)
        )
        for lag in LAGS
    }
    rolling_means = {
        f"roll_{size}_mean": _mean(F.slice(tail, 1, size)) for size in MEAN_WINDOWS
    }
    return lags | rolling_means


def _mean(values: Column) -> Column:
    non_null_values = F.array_compact(values)
    return F.try_divide(
        F.aggregate(non_null_values, F.lit(0.0), lambda acc, x: acc + x),
        F.array_size(non_null_values),
    )
