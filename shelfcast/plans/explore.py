"""Exploratory jobs: snapshot profiling, baseline scoring, and ranking published forecasts against the baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.metrics import MACHINE_EPSILON
from shelfcast.operators.accuracy import forecast_leaderboard
from shelfcast.operators.baselines import baseline_forecasts, baseline_scores
from shelfcast.operators.explore import sales_overview
from shelfcast.operators.panel import trailing_days
from shelfcast.operators.profile import column_profile, describe_numeric
from shelfcast.operators.sampling import sample_pairs
from shelfcast.schema import KEY
from shelfcast.session import checkpoint, run_concurrently
from shelfcast.sources.reports import write_report
from shelfcast.sources.snapshots import read_snapshot

BASELINE_TITLES = {"naive": "Naive", "ma7": "7-Day MA", "ma30": "30-Day MA"}


def explore(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write a sales overview, two column profiles and a scatter plot sample of the latest snapshot; return the overview."""
    panel = read_snapshot(spark, source)
    overview, *_ = run_concurrently(
        spark,
        lambda: write_report(
            sales_overview(panel), output, "sales_overview", "section", "label"
        ),
        lambda: write_report(column_profile(panel), output, "column_profile", "rank"),
        lambda: write_report(
            describe_numeric(panel), output, "describe_numeric", "column_name"
        ),
        lambda: write_report(sample_pairs(panel), output, "temperature_pairs", *KEY),
    )
    return overview


def score_baselines(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write baseline error metrics for total daily sales and the last 30 days of forecasts; return the metrics."""
    forecasts = checkpoint(baseline_forecasts(read_snapshot(spark, source)))
    scores = baseline_scores(forecasts, BASELINE_TITLES, MACHINE_EPSILON).drop("smape")
    scores_report, _ = run_concurrently(
        spark,
        lambda: write_report(scores, output, "baseline_scores", "rmse"),
        lambda: write_report(
            trailing_days(forecasts), output, "baseline_overlay", "dt"
        ),
    )
    return scores_report


def rank_issued_forecasts(
    forecasts: DataFrame, panel: DataFrame, output: str
) -> DataFrame:
    """Write the leaderboard of issued forecasts and baselines, best first."""
    return write_report(
        forecast_leaderboard(forecasts, panel), output, "forecast_leaderboard", "rank"
    )
