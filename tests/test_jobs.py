"""End-to-end tests for CLI jobs: published outputs, failure handling and resuming runs."""

from __future__ import annotations

import datetime
import re
import threading
import time
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfcast.cli import main
from shelfcast.queries.features import FEATURE_MATRIX_SQL
from shelfcast.schema import ISSUED_FORECASTS, PANEL, PANEL_FEED, RAW_PANEL
from shelfcast.sources.snapshots import read_snapshot
from shelfcast.sources.tables import panel_path, read_parquet
from tests.builders import NAN, arrow_table, day, make_feed_row, make_series, values


def get_output_commit_times(output_dir: str) -> dict[str, int]:
    """Map each output in a directory to the modification time of its _SUCCESS marker."""
    markers = {
        str(marker.parent.relative_to(output_dir)): marker
        for marker in sorted(Path(output_dir).rglob("_SUCCESS"))
    }
    return {
        re.sub(r"/version=\d+|/\w{16}\.parquet", "", name): marker.stat().st_mtime_ns
        for name, marker in markers.items()
    }


def raise_error(*_, **__):
    raise RuntimeError("made-up failure")


@pytest.mark.parametrize(
    "job",
    [
        "explore",
        "baselines",
        "train",
        "backtest",
        "forecast",
        "validation-page",
        "rebuild",
    ],
)
def test_job_reports_missing_snapshot(spark, tmp_path, output, capsys, job):
    assert main([job, "--input", str(tmp_path), "--output", output], spark) == 1
    assert "no finished train_sample_* snapshot" in capsys.readouterr().err


def test_explore_and_baselines_run_on_loaded_snapshot(spark, awkward_data, output):
    assert (
        main(
            ["load", "--input", awkward_data, "--output", output, "--rows", "300"],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(f"{output}/train_sample_300.parquet").count() == 300
    for job in ("explore", "baselines"):
        assert main([job, "--input", output, "--output", output], spark) == 0
    assert set(get_output_commit_times(output)) == {
        *("train_sample_300.parquet", "preview", "quarantine.parquet"),
        *("sales_overview", "column_profile", "describe_numeric", "temperature_pairs"),
        *("baseline_scores", "baseline_overlay"),
    }


def test_loads_export_without_feed_ids(spark, tmp_path, output):
    rows = [make_feed_row(0, offset, 1.0) for offset in range(5)] * 2 + [
        make_feed_row(0, None, sales) for sales in (1.0, 2.0)
    ]
    pq.write_table(arrow_table(RAW_PANEL, rows), tmp_path / "export.parquet")
    assert (
        main(
            [
                "load",
                "--input",
                str(tmp_path / "export.parquet"),
                "--output",
                output,
                "--rows",
                "4",
            ],
            spark,
        )
        == 0
    )
    assert len(set(values(read_snapshot(spark, output), "dt"))) == 4
    assert spark.read.parquet(f"{output}/quarantine.parquet").count() == 2


def test_merges_exports_with_schema_drift_into_one_snapshot(
    spark, tmp_path, output, capsys
):
    typed_date_schema = {
        name: dtype for name, dtype in PANEL.items() if name != "city_id"
    } | {"hours_stock_status": "array<double>"}
    pq.write_table(
        arrow_table(
            typed_date_schema, make_series([1], hours_stock_status=[0.5, NAN, -0.5]) * 2
        ),
        tmp_path / "a.parquet",
    )
    string_date_schema = typed_date_schema | {"dt": "string", "aisle": "int"}
    pq.write_table(
        arrow_table(string_date_schema, [make_feed_row(0, 1, 2.0, aisle=4)]),
        tmp_path / "b.parquet",
    )
    assert (
        main(["load-exports", "--input", str(tmp_path), "--output", output], spark) == 0
    )
    loaded_rows = values(
        read_snapshot(spark, output), "dt", "city_id", "hours_stock_status", "aisle"
    )
    assert loaded_rows == [(day(0), None, [1, None, 0], None), (day(1), None, None, 4)]
    assert (
        main(
            ["load", "--input", str(tmp_path / "a.parquet"), "--output", output], spark
        )
        == 0
    )

    pq.write_table(arrow_table({"dt": "date"}, []), tmp_path / "c.parquet")
    assert (
        main(["load-exports", "--input", str(tmp_path), "--output", output], spark) == 1
    )
    assert "c.parquet: column store_id is absent" in capsys.readouterr().err


def test_queries_and_streams_run_from_cli(spark, small_data, tmp_path, output):
    assert (
        main(
            ["query", "daily_totals", "--input", small_data, "--output", output], spark
        )
        == 0
    )
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    pq.write_table(
        arrow_table(PANEL, make_series([1, 2])), landing_dir / "monday.parquet"
    )
    assert (
        main(
            ["stream", "series-state", "--input", str(landing_dir), "--output", output],
            spark,
        )
        == 0
    )
    assert set(get_output_commit_times(output)) == {
        "daily_totals.parquet",
        "tails/batches-00000000-00000000",
    }


@pytest.mark.parametrize(
    ("job", "published"),
    [
        ("validate", {"accepted.parquet", "quarantine.parquet"}),
        ("store-panel", {"demand_panel.parquet"}),
        ("merge-feed", {"panel", "panel_quarantine"}),
        ("update-features", {"features"}),
        ("publish-forecasts", {"latest_forecasts"}),
        ("rank-forecasts", {"forecast_leaderboard"}),
    ],
)
def test_table_jobs_run_from_cli(spark, tmp_path, output, job, published):
    forecast_rows = make_series(
        [0], model_label="champion", origin_dt=day(-1), pred=1.0
    )
    pq.write_table(
        arrow_table(PANEL, make_series([1, 2])), tmp_path / "demand_panel.parquet"
    )
    pq.write_table(
        arrow_table(PANEL_FEED, [make_feed_row(1, 2, 3.0)]),
        tmp_path / "panel_feed.parquet",
    )
    pq.write_table(
        arrow_table(ISSUED_FORECASTS, forecast_rows),
        tmp_path / "issued_forecasts.parquet",
    )
    input_path = panel_path(str(tmp_path)) if job == "store-panel" else str(tmp_path)
    assert main([job, "--input", input_path, "--output", output], spark) == 0
    assert {child.name for child in Path(output).iterdir()} == published


def test_export_fails_without_forecast(spark, small_data, output, capsys):
    assert (
        main(["export", "--input", panel_path(small_data), "--output", output], spark)
        == 1
    )
    assert "forecast_total is absent" in capsys.readouterr().err


def test_backtest_page_quarantines_malformed_lines(spark, tmp_path, output):
    # Synthetic log with one malformed line.
    (tmp_path / "log.csv").write_text(
        "dt,y_true,y_pred\n2024-01-01,10,11\n2024-01-02,#,1\n2024-01-03,10,17\n"
    )
    assert (
        main(
            [
                "backtest-page",
                "--input",
                str(tmp_path),
                "--output",
                output,
                "--start",
                "2024-01-02",
            ],
            spark,
        )
        == 0
    )
    page_dir = f"{output}/backtest_page"
    assert read_parquet(spark, f"{page_dir}/malformed_lines.parquet").first()[1:] == (
        3,
        "2024-01-02,#,1",
    )
    for name, expected_rmse in {
        "daily": ["5.0"],
        "metrics_as_of": ["5.0"],
        "recent_steps": ["1.0", "5.0"],
    }.items():
        assert [
            row.rmse_to_date
            for row in spark.read.csv(f"{page_dir}/{name}", header=True).collect()
        ] == expected_rmse
