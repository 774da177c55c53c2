"""The feature matrix and its train/validation split."""

from __future__ import annotations

import datetime
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_literal
from shelfcast.functions.missing import add_placeholder_rows
from shelfcast.operators.features import (
    build_features,
    is_warmup,
    lag_features,
    summarise_hours,
)
from shelfcast.operators.panel import (
    distinct_days,
    filter_dates,
    deduplicate_daily_rows,
    date_span_aggregates,
)
from shelfcast.operators.series_state import FROZEN_FEATURES, series_tails
from shelfcast.schema import FEATURES, HOLDOUT_DAYS, KEY, LAGS, SERIES_KEY, TARGET
from shelfcast.session import broadcast_if_small, checkpoint, materialize

WARMUP, TRAIN, VALID = "warmup", "train", "valid"


@dataclass(frozen=True)
class FeatureMatrix:
    """A panel's model input. The holdout runs from ``cutoff`` to ``last_day``; both are None if there are no rows."""

    panel: DataFrame
    leak_free: bool
    cutoff: datetime.date | None
    last_day: datetime.date | None
    stored_rows: DataFrame | None = None

    @cached_property
    def rows(self) -> DataFrame:
        """The ordered features and label of every row after the warm-up period, marked ``train`` or ``valid``."""
        return (
            self._rows_of(self.panel) if self.stored_rows is None else self.stored_rows
        )

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("dt") < date_literal(self.cutoff))

    @cached_property
    def valid(self) -> DataFrame:
        in_holdout = F.col("dt") >= date_literal(self.cutoff)
        if self.leak_free or self.stored_rows is not None:
            return self.rows.filter(in_holdout)
        # Standard features only need sales from earlier rows, so prune the array columns when reading the history.
        sales_history = self.panel.filter(~in_holdout).select(*KEY, TARGET)
        feature_input = self.panel.filter(in_holdout).unionByName(
            sales_history, allowMissingColumns=True
        )
        return self._rows_of(feature_input).filter(in_holdout)

    def stored(self) -> FeatureMatrix:
        """Return a materialized copy of the matrix, so repeated reads do not recompute it."""
        return replace(self, stored_rows=materialize(self.rows, "features"))

    def state(self, origin: datetime.date | None) -> DataFrame:
        """Return each series' ``tail`` of matrix rows up to ``origin``, with the frozen features of its latest row.

        Only sales are scanned over the full history. Arrays and regressors are read only for dates on which a series
        ends, and dates before the origin are filtered to the series that end on them. A materialized matrix of
        standard features already contains this data, so the panel is not rescanned in that case.
        """
        use_stored = self.stored_rows is not None and not self.leak_free
        history = (self.rows if use_stored else self.panel).filter(
            F.col("dt") <= date_literal(origin)
        )
        usable = history if use_stored else drop_warmup(_with_lags(history))
        tails = checkpoint(
            series_tails(usable).withColumn("dt", F.get("tail", 0)["dt"])
        )
        stale_keys = broadcast_if_small(
            tails.filter(F.col("dt") < date_literal(origin)).select(*KEY)
        )
        stale_rows = filter_dates(history, distinct_days(stale_keys)).join(
            stale_keys, list(KEY), "left_semi"
        )
        last_rows = filter_dates(history, [origin]).unionByName(stale_rows)
        latest_features = (
            last_rows if use_stored else summarise_hours(last_rows)
        ).select(*KEY, *FROZEN_FEATURES)
        return tails.join(deduplicate_daily_rows(latest_features), list(KEY)).drop("dt")

    def _rows_of(self, panel: DataFrame) -> DataFrame:
        return build_matrix_rows(
            build_features(panel, leak_free=self.leak_free), self.cutoff
        )


def feature_matrix(
    panel: DataFrame, *, leak_free: bool = False, holdout_days: int = HOLDOUT_DAYS
) -> FeatureMatrix:
    """Build a feature matrix whose holdout covers the last usable day and the ``holdout_days`` before it."""
    last_day = last_usable_day(panel)
    return FeatureMatrix(
        panel,
        leak_free,
        last_day and last_day - datetime.timedelta(holdout_days),
        last_day,
    )


def build_matrix_rows(features: DataFrame, cutoff: datetime.date | None) -> DataFrame:
    """Drop warm-up rows from a feature table and select the key, split, features and label."""
    return drop_warmup(features).select(
        *KEY, holdout_split(date_literal(cutoff)).alias("split"), *FEATURES, TARGET
    )


def drop_warmup(features: DataFrame) -> DataFrame:
    """Drop warm-up rows, which are missing a lag or rolling mean."""
    return features.filter(~is_warmup())


def filter_labelled(rows: DataFrame) -> DataFrame:
    """Keep rows with non-null sales."""
    return rows.filter(F.col(TARGET).isNotNull())


def holdout_split(cutoff: Column) -> Column:
    """Return ``train`` for dates before the cutoff and ``valid`` otherwise."""
    return F.when(F.col("dt") < cutoff, TRAIN).otherwise(VALID)


def last_usable_day(panel: DataFrame) -> datetime.date | None:
    """Return the latest date on which at least one series is past its warm-up period.

    If any series has non-null sales on each of the panel's final eight days, this is the panel's last date. That fast
    path almost always applies and only needs those days; only the fallback shuffles the full panel.
    """
    last_day = panel.agg(F.max("dt")).first()[0]
    end_date = date_literal(last_day)
    max_lag = max(LAGS)
    day_bitmask = F.bit_or(
        F.pow(F.lit(2), F.datediff(end_date, "dt")).cast("int")
    ).alias("days")
    recent = (
        filter_labelled(panel)
        .filter(F.col("dt") >= F.date_sub(end_date, max_lag))
        .groupBy(*SERIES_KEY)
        .agg(day_bitmask)
    )
    if not recent.filter(F.bit_count("days") > max_lag).isEmpty():
        return last_day
    return drop_warmup(_with_lags(panel)).agg(F.max("dt")).first()[0]


def split_summary(panel: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Return row, series and unlabelled-row counts and the date range of the warm-up, train and validation splits."""
    return summarise_splits(
        _with_lags(panel),
        F.date_sub(date_literal(last_usable_day(panel)), holdout_days),
    )


def summarise_splits(days: DataFrame, cutoff: Column) -> DataFrame:
    """Compute :func:`split_summary` for rows that already have lag features."""
    split = F.when(is_warmup(), WARMUP).otherwise(holdout_split(cutoff)).alias("split")
    per_series = days.groupBy(*SERIES_KEY, split).agg(
        *date_span_aggregates(), F.count_if(F.isnull(TARGET)).alias("n_unlabelled")
    )
    return (
        add_placeholder_rows(per_series, "split", [WARMUP, TRAIN, VALID])
        .groupBy("split")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("n_rows").alias("n_series"),
            F.sum("n_unlabelled").alias("n_unlabelled"),
            F.min("first_dt").alias("first_dt"),
            F.max("last_dt").alias("last_dt"),
        )
        .fillna(0)
    )


def _with_lags(panel: DataFrame) -> DataFrame:
    return deduplicate_daily_rows(panel).withColumns(lag_features())
