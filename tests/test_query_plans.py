"""Tests for the physical plan properties that queries need to run at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from shelfcast.operators import splits
from shelfcast.queries import find_queries

QUERIES = find_queries()


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain(name: str) -> str:
        df: DataFrame = QUERIES[name](spark, small_data)
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str, node_type: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_type}\b", plan, re.MULTILINE))


def test_feature_matrix_uses_one_scan_and_one_window_without_shuffling_arrays(plan_of):
    plan = plan_of("feature_matrix")
    assert (steps(plan, "Scan"), steps(plan, "Exchange"), steps(plan, "Window")) == (
        1,
        2,
        1,
    )
    assert "Python" not in plan
    for shuffled_columns in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan):
        assert not re.search(r"hours_sale#|hours_stock_status#", shuffled_columns)


def test_deduplicates_before_first_shuffle_and_prunes_columns(plan_of):
    plan = plan_of("store_baseline_forecasts")
    assert plan.index("partial_first") < plan.index(") Exchange\n")
    assert (
        "ReadSchema: struct<store_id:bigint,product_id:bigint,dt:date,sale_amount:double>"
        in plan
    )


def test_forecast_uses_one_python_node_and_prunes_history_scan_to_sales(
    plan_of, monkeypatch
):
    history_plans = []
    original_checkpoint = splits.checkpoint

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        history_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(splits, "checkpoint", checkpoint_spy)
    plan = plan_of("recursive_item_forecast")
    assert steps(plan, "ArrowEvalPython") == 1 and steps(plan, "Exchange") <= 2
    assert (
        len(re.findall(r"PushedFilters: .*(?:In|[ \[]EqualTo)\(dt,", plan))
        == steps(plan, "Scan parquet")
        > 0
    )
    schemas = re.findall("ReadSchema: (.*)", "\n".join(history_plans))
    assert schemas == [
        "struct<store_id:bigint,product_id:bigint,dt:date,sale_amount:double>"
    ]


def test_date_range_filter_prunes_partitions(plan_of):
    assert re.search(
        r"PartitionFilters: .*>= 2024-02-01.*<= 2024-02-29",
        plan_of("store_and_scan_panel"),
    )


def test_top_categories_applies_window_group_limit_before_shuffle(plan_of):
    assert steps(plan_of("top_categories_by_store"), "WindowGroupLimit") == 2


@pytest.mark.parametrize(
    "name",
    [
        "series_coverage",
        "fill_series_calendar",
        "common_support_leaderboard",
        "sort_panel",
    ],
)
def test_global_aggregates_avoid_cross_joins(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan_of(name))
