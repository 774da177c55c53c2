"""Per-series forecasting state: the latest row and the last 30 sales values."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_literal
from shelfcast.functions.tails import tail_features
from shelfcast.operators.features import with_calendar_features
from shelfcast.operators.ordering import rank_by
from shelfcast.schema import (
    FEATURES,
    HOURLY_FEATURES,
    KEY,
    REGRESSORS,
    SERIES_KEY,
    TAIL_LENGTH,
    TARGET,
)

# Features that are unknown for future dates; forecasts carry their latest values forward.
FROZEN_FEATURES = (*REGRESSORS, *HOURLY_FEATURES)


def latest_per_series(df: DataFrame) -> DataFrame:
    """Return the latest full row of each series, including nulls. Rows are partially aggregated before the shuffle."""
    value_cols = [name for name in df.columns if name not in KEY]
    return df.groupBy(*SERIES_KEY).agg(
        F.max("dt").alias("dt"),
        *(F.max_by(name, "dt").alias(name) for name in value_cols),
    )


def series_tails(daily: DataFrame) -> DataFrame:
    """Return one row per series with a ``tail`` array of up to 30 most recent dates and sales, newest first.

    ``daily`` must be unique by series and day.
    """
    recent = daily.withColumn("_age", rank_by(F.desc("dt"), within=SERIES_KEY)).filter(
        F.col("_age") <= TAIL_LENGTH
    )
    tail = F.sort_array(F.collect_list(F.struct("dt", TARGET)), asc=False)
    return recent.groupBy(*SERIES_KEY).agg(tail.alias("tail"))


def with_tail_state(tails: DataFrame) -> DataFrame:
    """Add each tail's last date and length, and the lags and rolling means for the following day."""
    tail_metadata = {"last_dt": F.get("tail", 0)["dt"], "n_tail": F.array_size("tail")}
    return tails.withColumns(tail_metadata | tail_features(F.col("tail")[TARGET]))


def next_day_frame(state: DataFrame, origin: datetime.date | None) -> DataFrame:
    """Build features for the day after ``origin`` from each series' tail and frozen features, even if stale."""
    next_day = with_tail_state(state).withColumn(
        "dt", F.date_add(date_literal(origin), 1)
    )
    return with_calendar_features(next_day).select(*KEY, *FEATURES)
