"""Tests for building the initial forecast state from stored features."""

from __future__ import annotations

from dataclasses import replace

import pytest

from shelfcast.operators.splits import feature_matrix
from tests.builders import day, make_panel, make_series


@pytest.fixture(scope="module")
def panel(spark):
    active_series = [
        row | {"hours_sale": [row["sale_amount"], 1.0]}
        for row in make_series(range(45), discount=0.5)
    ]
    inactive_series = make_series(
        [*range(12), None], product=2, hours_stock_status=[0, 1]
    )
    return make_panel(
        spark, active_series, inactive_series * 2, make_series(range(5), product=3)
    )


def test_stored_matrix_returns_same_state_without_source_panel(panel):
    matrix = feature_matrix(panel)
    state_rows = replace(matrix.stored(), panel=panel.limit(0)).state(day(42)).collect()
    assert len(state_rows) == 2
    assert sorted(state_rows) == sorted(matrix.state(day(42)).collect())


def test_stored_leak_free_features_do_not_shift_state_by_one_day(panel):
    state_df = feature_matrix(panel, leak_free=True).stored().state(day(42))
    assert state_df.filter("product_id = 1").first().hours_sale_max == 42
