from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfcast.errors import SchemaError
from shelfcast.operators.features import (
    build_features,
    summarise_hours,
    with_history_features,
)
from shelfcast.operators.panel import daily_regressors, daily_totals
from shelfcast.operators.series_state import (
    latest_per_series,
    next_day_frame,
    series_tails,
)
from shelfcast.operators.splits import feature_matrix, last_usable_day, split_summary
from shelfcast.schema import FEATURES, HISTORY_FEATURES, SERIES_KEY
from tests.builders import day, make_panel, make_series, values

RAMP = make_series(range(1, 11))


def test_history_features_ignore_duplicate_rows(spark):
    features = values(
        build_features(make_panel(spark, RAMP, RAMP[3:6])), *HISTORY_FEATURES
    )
    assert len(features) == 10
    assert [features[0], features[7], features[9]] == [
        (None, None, 1, 1),
        (7, 1, 5, 4.5),
        (9, 3, 7, 5.5),
    ]


def test_lags_use_row_offsets_by_default_and_support_day_offsets(spark):
    sparse_df = make_panel(spark, make_series([1]), make_series([3, 8], start=7))
    assert values(with_history_features(sparse_df), *HISTORY_FEATURES)[1] == (
        1,
        None,
        2,
        2,
    )
    assert values(with_history_features(sparse_df, "days"), *HISTORY_FEATURES)[1] == (
        None,
        1,
        3,
        2,
    )


def test_holdout_spans_31_dates_after_warmup_is_dropped(spark):
    matrix = feature_matrix(make_panel(spark, make_series(range(50))))
    assert (matrix.cutoff, matrix.last_day) == (day(19), day(49))
    assert values(matrix.rows, "split") == ["train"] * 12 + ["valid"] * 31


def test_last_usable_day_ignores_series_in_warmup(spark):
    sparse_rows = [
        row for offset in range(0, 40, 5) for row in make_series([1], start=offset)
    ]
    assert last_usable_day(
        make_panel(spark, sparse_rows, make_series([1, 2], product=2, start=90))
    ) == day(35)
    assert last_usable_day(make_panel(spark, sparse_rows)) == day(35)


def test_warmup_only_panel_has_empty_train_and_validation_splits(spark):
    summary_df = split_summary(make_panel(spark, make_series([1, None, 3])))
    assert sorted(summary_df.collect()) == [
        ("train", 0, 0, 0, None, None),
        ("valid", 0, 0, 0, None, None),
        ("warmup", 3, 1, 1, day(0), day(2)),
    ]


def test_leak_free_features_do_not_depend_on_same_day_sales(spark):
    def compute_features(last_sales: float, leak_free: bool) -> list:
        last_day_rows = make_series(
            [last_sales],
            start=10,
            hours_sale=[last_sales],
            hours_stock_status=[int(last_sales)],
        )
        return values(
            build_features(make_panel(spark, RAMP, last_day_rows), leak_free=leak_free),
            *FEATURES,
        )

    assert compute_features(0, leak_free=True) == compute_features(99, leak_free=True)
    assert compute_features(0, leak_free=False) != compute_features(99, leak_free=False)


def test_next_day_frame_falls_back_to_last_value_only_for_short_history(spark):
    panel_df = make_panel(spark, RAMP, make_series([None, 2, 3, 4, 5, 6, 7], product=2))
    latest_df = latest_per_series(summarise_hours(panel_df)).drop("dt")
    next_day_df = next_day_frame(
        series_tails(panel_df).join(latest_df, list(SERIES_KEY)), day(9)
    )
    assert values(next_day_df, "dt", *HISTORY_FEATURES, order=["product_id"]) == [
        (day(10), 10, 4, 7, 5.5),
        (day(10), 7, None, 4.5, 4.5),
    ]
    assert values(
        next_day_frame(feature_matrix(panel_df).state(day(9)), day(9)),
        *HISTORY_FEATURES,
    ) == [(10, 10, 9, 9)]


def test_lags_support_custom_keys_and_target(spark):
    panel_df = make_panel(
        spark,
        make_series([0], discount=0.5),
        make_series([0], store=2, start=3),
        make_series([0], 3, 1, 4, discount=1.0),
    )
    lagged_df = with_history_features(panel_df, keys=["product_id"], target="discount")
    assert values(lagged_df, "lag_1", "roll_7_mean") == [
        (None, 0.5),
        (0.5, 0.5),
        (None, 0.75),
    ]
    with pytest.raises(SchemaError, match="aisle, margin"):
        with_history_features(panel_df, keys=["aisle"], target="margin")


def test_missing_dates_are_skipped_in_totals_and_filled_in_regressors(spark):
    panel_df = make_panel(
        spark,
        make_series([None], discount=0.5),
        make_series([2], start=2, discount=1.0),
    )
    assert values(daily_totals(panel_df), "dt", "actual") == [(day(0), 0), (day(2), 2)]
    assert values(daily_regressors(panel_df), "y", "discount") == [
        (0, 0.5),
        (0, None),
        (2, 1),
    ]
    assert daily_regressors(panel_df.filter(F.lit(False))).isEmpty()
