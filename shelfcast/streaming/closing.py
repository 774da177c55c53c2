"""Stream actual and predicted daily totals from the feed, finalizing each day once its allowed lateness expires."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import day_start, parse_feed_date
from shelfcast.models.ensemble import BoostedModel, score
from shelfcast.operators.feed import accepted_rows, deduplicate_deliveries
from shelfcast.operators.logs import daily_log
from shelfcast.operators.panel import distinct_days, filter_dates
from shelfcast.operators.splits import drop_warmup, filter_labelled
from shelfcast.plans.maintain import (
    create_feature_table,
    feature_table,
    update_feature_table,
)
from shelfcast.schema import PANEL_FEED
from shelfcast.session import run_concurrently
from shelfcast.streaming.job import StreamJob

ALLOWED_LATENESS_DAYS = 5


class FinalizedTotalsStream(StreamJob):
    """Maintain actual and predicted daily totals of feed rows, computing their features incrementally.

    A day is finalized ``lateness_days`` after it ends in UTC. Rows received at or after that cutoff go to the ``late``
    table and are excluded from the totals. Lateness depends only on each row's ``received_at``, not on micro-batch
    boundaries. Features depend only on earlier days, which are finalized first. All state lives in the job's tables,
    which are bootstrapped from ``panel``.
    """

    layout = PANEL_FEED

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        panel: DataFrame,
        model: BoostedModel,
        lateness_days: int = ALLOWED_LATENESS_DAYS,
    ):
        super().__init__(spark, output)
        self.model = model
        self.lateness_days = lateness_days
        self.features = feature_table(spark, f"{output}/features")
        if not self.features.next_batch():
            create_feature_table(panel, self.features)
        self.late = self.table("late", {**PANEL_FEED, "dt": "date"}, ["feed_id"])
        self.clock = self.table(
            "clock", {"stream": "string", "received_at": "timestamp"}, ["stream"]
        )
        metrics_schema = {
            "n_rows": "bigint",
            "n_late": "bigint",
            "y_true": "double",
            "y_pred": "double",
        }
        self.totals = self.table("totals", {"dt": "date", **metrics_schema}, ["dt"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_on_time = F.col("received_at") < self._closing_time(parse_feed_date("dt"))
        late_df = deduplicate_deliveries(accepted_rows(batch_df.filter(~is_on_time)))
        late_df = late_df.join(
            filter_dates(self.late.appended(before=batch_id), distinct_days(late_df)),
            "feed_id",
            "left_anti",
        )
        arrival_times_df = batch_df.select("received_at").union(
            self.clock.read(before=batch_id).select("received_at")
        )
        clock_df = arrival_times_df.agg(
            F.lit("feed").alias("stream"), F.max("received_at").alias("received_at")
        )
        updated_features_df, late_df, _ = run_concurrently(
            self.spark,
            # Offset the batch ID because the feature table's first batch is the initial panel load.
            lambda: update_feature_table(
                batch_df.filter(is_on_time), self.features, batch_id + 1
            ),
            lambda: self.late.commit(late_df, batch_id),
            lambda: self.clock.commit(clock_df, batch_id),
        )

        affected_dates_df = (
            updated_features_df.dropna(subset="feed_id")
            .select("dt")
            .union(late_df.select("dt"))
            .distinct()
        )
        dates = distinct_days(affected_dates_df)
        feed_features_df = filter_labelled(
            drop_warmup(filter_dates(self.features.read(), dates))
        ).dropna(subset="feed_id")
        late_counts_df = (
            filter_dates(self.late.appended(), dates)
            .groupBy("dt")
            .agg(F.count("*").alias("n_late"))
        )
        totals_df = affected_dates_df.join(
            daily_log(score(feed_features_df, self.model)), "dt", "left"
        ).join(late_counts_df, "dt", "left")
        self.totals.commit(totals_df.fillna(0), batch_id)

    def result(self) -> DataFrame:
        """Return the totals for every day with an accepted row.

        A day is ``closed`` once the stream's maximum ``received_at`` reaches that day's cutoff.
        """
        totals_df = self.totals.read()
        max_received_at = self.clock.read().select(F.max("received_at")).scalar()
        return totals_df.select(
            "dt",
            (max_received_at >= self._closing_time(F.col("dt"))).alias("closed"),
            *totals_df.columns[1:],
        )

    def _closing_time(self, date_col: Column) -> Column:
        return day_start(F.date_add(date_col, self.lateness_days + 1))
