"""The command line: ``python -m shelfcast <job> --input <path> --output <folder>``."""

from __future__ import annotations

import argparse
import datetime
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast import schema
from shelfcast.errors import MissingInputError, ShelfcastError
from shelfcast.models.additive import TERMS, as_store_models
from shelfcast.models.catalog import ModelCatalog
from shelfcast.models.ensemble import BoostedModel
from shelfcast.operators.sampling import SAMPLE_ROWS
from shelfcast.operators.splits import feature_matrix
from shelfcast.plans import (
    backtest,
    dashboard,
    explore,
    forecast,
    ingest,
    maintain,
    rebuild,
    refresh,
    train,
)
from shelfcast.plans.outputs import model_folder
from shelfcast.queries import find_queries
from shelfcast.session import build_session
from shelfcast.sources import tables
from shelfcast.sources.day_table import DayTable
from shelfcast.sources.reports import read_csv_bodies
from shelfcast.sources.snapshots import read_snapshot
from shelfcast.streaming import closing, feed, histories, hourly, scoring
from shelfcast.streaming.job import StreamJob

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], DataFrame | None]

_SNAPSHOTS_HELP = (
    "a folder of snapshots, of which the newest is read, or one *.parquet panel"
)
_TABLES_HELP = "a folder of input tables"
_RAW_INPUT_HELP = (
    "a folder of input tables, whose feed is read, or one *.parquet export"
)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one job and show the first rows of its result. Returns the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    try:
        result = options.command(spark or build_session(), options)
    except ShelfcastError as error:
        print(f"shelfcast: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfcast", description="Retail demand analytics and forecasting on Spark."
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(command: Command, input_help: str) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        job = jobs.add_parser(name, help=command.__doc__, description=command.__doc__)
        job.add_argument("--input", required=True, help=input_help)
        job.add_argument("--output", required=True, help="the folder to publish in")
        job.set_defaults(command=command)
        return job

    def add_models(job: argparse.ArgumentParser) -> argparse.ArgumentParser:
        job.add_argument(
            "--models", help="the model folder (default: models in the output folder)"
        )
        return job

    add(_load, _RAW_INPUT_HELP).add_argument(
        "--rows", type=int, default=SAMPLE_ROWS, help="the size of the sample"
    )
    exports = add(
        _load_exports, "a folder of *.parquet exports of the panel, or one of them"
    )
    exports.add_argument(
        "--rows", type=int, help="the size of a sample (default: all rows)"
    )
    for command in (_explore, _baselines, _train, _backtest):
        add(command, _SNAPSHOTS_HELP)
    add_models(add(_forecast, _SNAPSHOTS_HELP)).add_argument(
        "--days", type=int, default=schema.HORIZON_DAYS
    )
    add_models(add(_refresh, _TABLES_HELP))
    add(_forecast_by_plan, _TABLES_HELP).add_argument(
        "--terms", help="fitted additive terms, in place of additive_models"
    )
    add(_export, _SNAPSHOTS_HELP)
    add(_rebuild, _SNAPSHOTS_HELP).add_argument(
        "--stage", choices=rebuild.STAGES, help="run this stage alone"
    )
    for page in (
        add_models(add(_validation_page, _SNAPSHOTS_HELP)),
        add(_backtest_page, "a folder of CSV logs"),
    ):
        page.add_argument(
            "--start", type=datetime.date.fromisoformat, help="the first day shown"
        )
        page.add_argument(
            "--end", type=datetime.date.fromisoformat, help="the last day shown"
        )
    add_models(add(_importance_page, _SNAPSHOTS_HELP))
    add(_store_panel, _SNAPSHOTS_HELP)
    add(_validate, _RAW_INPUT_HELP)
    for command in (_merge_feed, _update_features, _publish_forecasts, _rank_forecasts):
        add(command, _TABLES_HELP)

    stream = add_models(add(_stream, "the inbox in which Parquet deliveries arrive"))
    stream.add_argument("name", choices=_STREAM_FACTORIES)
    stream.add_argument(
        "--tables",
        help="the input tables, for forecast-error, closed-totals and score-then-train",
    )
    stream.add_argument(
        "--every",
        help="keep running, with this interval between batches, such as '1 minute'",
    )
    stream.add_argument(
        "--lateness-days",
        type=int,
        help="close older days, for the totals and hourly-to-daily",
    )
    stream.add_argument(
        "--max-files", type=int, help="the most files that one batch takes"
    )

    query = add(_query, _TABLES_HELP)
    queries = find_queries()
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {function.__doc__}" for name, function in queries.items()
    )
    return parser


def _load(spark: SparkSession, options: Options) -> DataFrame:
    """Write a sampled snapshot of the delivered rows, a preview and a quarantine."""
    return ingest.load_snapshot(
        tables.read_raw_rows(spark, options.input), options.output, options.rows
    )


def _load_exports(spark: SparkSession, options: Options) -> DataFrame:
    """Write panel exports of differing layouts as one snapshot, with a preview and a quarantine."""
    return ingest.load_snapshot(
        tables.read_exports(spark, options.input), options.output, options.rows
    )


def _explore(spark: SparkSession, options: Options) -> DataFrame:
    """Profile the columns and summarise the sales."""
    return explore.explore(spark, options.input, options.output)


def _baselines(spark: SparkSession, options: Options) -> DataFrame:
    """Score the naive and moving-average forecasts."""
    return explore.score_baselines(spark, options.input, options.output)


def _train(spark: SparkSession, options: Options) -> DataFrame:
    """Fit and rank the models, and save the preferred one."""
    return train.train_and_compare(spark, options.input, options.output)


def _backtest(spark: SparkSession, options: Options) -> DataFrame:
    """Refit and predict each holdout day, and log the errors."""
    return backtest.backtest(spark, options.input, options.output)


def _forecast(spark: SparkSession, options: Options) -> DataFrame:
    """Forecast the coming days per store and in total."""
    return forecast.forecast(
        spark,
        options.input,
        _load_catalog(spark, options),
        options.output,
        options.days,
    )


def _refresh(spark: SparkSession, options: Options) -> DataFrame:
    """Merge the feed into the stored panel, forecast from its new end and publish over the last forecast."""
    panel = tables.read_panel(spark, options.input)
    delivered = tables.read_panel_feed(spark, options.input)
    return refresh.refresh_forecast(
        panel, delivered, _load_catalog(spark, options), options.output
    )


def _forecast_by_plan(spark: SparkSession, options: Options) -> DataFrame:
    """Forecast each store from its additive model and planned regressors, without refitting."""
    if options.terms:
        models = as_store_models(
            tables.scan(spark, options.terms, {"store_id": "bigint", **TERMS})
        )
    else:
        models = tables.read_additive_models(spark, options.input)
    plans = tables.read_planned_regressors(spark, options.input)
    panel = tables.read_panel(spark, options.input)
    return forecast.forecast_stores_by_plan(models, plans, panel, options.output)


def _export(spark: SparkSession, options: Options) -> DataFrame:
    """Stack the daily history with the total forecast."""
    return forecast.export(spark, options.input, options.output)


def _rebuild(spark: SparkSession, options: Options) -> DataFrame:
    """Run snapshot, train, backtest, forecast and export, skipping what is finished."""
    return rebuild.rebuild(spark, options.input, options.output, options.stage)


def _validation_page(spark: SparkSession, options: Options) -> DataFrame:
    """Publish the dashboard's daily actual and predicted holdout sales."""
    catalog = _load_catalog(spark, options)
    return dashboard.validation_page(
        spark, options.input, catalog, options.output, options.start, options.end
    )


def _backtest_page(spark: SparkSession, options: Options) -> DataFrame:
    """Publish the dashboard's backtest logs with their cumulative errors."""
    return dashboard.backtest_page(
        read_csv_bodies(spark, options.input),
        options.output,
        options.start,
        options.end,
    )


def _importance_page(spark: SparkSession, options: Options) -> DataFrame:
    """Publish the dashboard's top features of every usable model."""
    return dashboard.importance_page(
        spark, options.input, _load_catalog(spark, options), options.output
    )


def _store_panel(spark: SparkSession, options: Options) -> None:
    """Store the panel as Parquet with one folder per day."""
    maintain.store_panel(
        read_snapshot(spark, options.input), tables.panel_path(options.output)
    )


def _validate(spark: SparkSession, options: Options) -> DataFrame:
    """Split the feed into accepted rows and a quarantine."""
    _, rejected = ingest.validate(
        tables.read_raw_rows(spark, options.input), options.output
    )
    return rejected.groupBy("status").count()


def _merge_feed(spark: SparkSession, options: Options) -> None:
    """Merge the feed into the panel table, which is first created if need be."""
    table = DayTable(spark, f"{options.output}/panel")
    if not table.exists():
        maintain.create_panel_table(tables.read_panel(spark, options.input), table)
    maintain.merge_feed(
        tables.read_panel_feed(spark, options.input),
        table,
        f"{options.output}/panel_quarantine",
    )


def _update_features(spark: SparkSession, options: Options) -> None:
    """Apply the feed to the feature table, which is first created if need be."""
    table = maintain.feature_table(spark, f"{options.output}/features")
    if not table.next_batch():
        maintain.create_feature_table(tables.read_panel(spark, options.input), table)
    maintain.update_feature_table(tables.read_panel_feed(spark, options.input), table)


def _publish_forecasts(spark: SparkSession, options: Options) -> None:
    """Apply issued forecast runs to the table of newest predictions."""
    table = DayTable(spark, f"{options.output}/latest_forecasts")
    maintain.publish_forecasts(
        tables.read_issued_forecasts(spark, options.input), table
    )


def _rank_forecasts(spark: SparkSession, options: Options) -> DataFrame:
    """Rank the issued forecasts against the baselines."""
    issued = tables.read_issued_forecasts(spark, options.input)
    panel = tables.read_panel(spark, options.input)
    return explore.rank_issued_forecasts(issued, panel, options.output)


def _stream(spark: SparkSession, options: Options) -> DataFrame:
    """Run a streaming job on the deliveries it has not seen yet."""
    job = _STREAM_FACTORIES[options.name](spark, options)
    job.start(
        options.input, every=options.every, max_files=options.max_files
    ).awaitTermination()
    return job.result()


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a named query and write its result as Parquet."""
    return tables.write_table(
        find_queries()[options.name](spark, options.input), options.output, options.name
    )


def _load_catalog(spark: SparkSession, options: Options) -> ModelCatalog:
    return ModelCatalog.from_folder(
        spark, options.models or model_folder(options.output)
    )


def _require_table_folder(options: Options) -> str:
    if not options.tables:
        raise MissingInputError(f"the stream {options.name} needs --tables")
    return options.tables


def _load_stream_model(spark: SparkSession, options: Options) -> BoostedModel:
    model = _load_catalog(spark, options).load_preferred()
    if model is None:
        raise MissingInputError(
            f"the stream {options.name} needs a trained model; see --models"
        )
    return model


def _scored_totals(spark: SparkSession, options: Options) -> StreamJob:
    return scoring.ScoredTotalsStream(
        spark, options.output, _load_stream_model(spark, options), options.lateness_days
    )


def _closed_totals(spark: SparkSession, options: Options) -> StreamJob:
    panel = tables.read_panel(spark, _require_table_folder(options))
    model = _load_stream_model(spark, options)
    lateness_days = (
        closing.ALLOWED_LATENESS_DAYS
        if options.lateness_days is None
        else options.lateness_days
    )
    return closing.FinalizedTotalsStream(
        spark, options.output, panel, model, lateness_days
    )


def _score_then_train(spark: SparkSession, options: Options) -> StreamJob:
    history = feature_matrix(
        tables.read_panel(spark, _require_table_folder(options))
    ).stored()
    return scoring.ScoreThenTrainStream(spark, options.output, history.rows)


def _forecast_error(spark: SparkSession, options: Options) -> StreamJob:
    return feed.ForecastErrorStream(
        spark,
        options.output,
        tables.read_issued_forecasts(spark, _require_table_folder(options)),
    )


_STREAM_FACTORIES: dict[str, Callable[[SparkSession, Options], StreamJob]] = {
    "feed-upsert": lambda spark, options: feed.FeedUpsertStream(spark, options.output),
    "forecast-error": _forecast_error,
    "lag-features": lambda spark, options: histories.LagFeatureStream(
        spark, options.output
    ),
    "series-state": lambda spark, options: histories.SeriesStateStream(
        spark, options.output
    ),
    "running-metrics": lambda spark, options: histories.RunningMetricsStream(
        spark, options.output
    ),
    "hourly-to-daily": lambda spark, options: hourly.HourlyToDailyStream(
        spark, options.output, options.lateness_days
    ),
    "hourly-error": lambda spark, options: hourly.HourlyErrorStream(
        spark, options.output
    ),
    "scored-totals": _scored_totals,
    "closed-totals": _closed_totals,
    "score-then-train": _score_then_train,
}
