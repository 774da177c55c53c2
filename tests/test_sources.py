from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.errors import MissingInputError, SchemaError
from shelfcast.schema import KEY, PANEL, PANEL_FEED, conform
from shelfcast.session import NANOSECONDS_SETTING
from shelfcast.sources.day_table import DayTable
from shelfcast.sources.reports import Report, read_csv_bodies, write_preview
from shelfcast.sources.snapshots import find_snapshot, read_snapshot, write_snapshot
from tests.builders import (
    arrow_table,
    day,
    make_feed_row,
    make_panel,
    make_series,
    table,
    values,
)

NOTES = Report(
    "notes",
    {"dt": "date", "amount": "double", "note": "string", "spare": "int"},
    ("dt",),
)


def mark_uncommitted(output_dir: str | Path) -> None:
    """Delete the latest _SUCCESS marker to simulate an interrupted write."""
    max(Path(output_dir).rglob("_SUCCESS")).unlink()


def test_schema_error_lists_all_missing_and_mistyped_columns(spark):
    invalid_df = (
        make_panel(spark).drop("discount").withColumn("sale_amount", F.lit("many"))
    )
    with pytest.raises(
        SchemaError,
        match="sale_amount is string, not double; column discount is absent",
    ):
        conform(invalid_df, PANEL, "panel")


def test_conform_casts_compatible_types_and_keeps_extra_columns(spark):
    compatible_df = make_panel(spark, make_series([1])).withColumns(
        {
            "store_id": F.lit(7),
            "discount": F.lit(1),
            "dt": F.col("dt").cast("timestamp_ntz"),
            "aisle": F.lit("a"),
        }
    )
    assert dict(conform(compatible_df, PANEL, "panel").dtypes) == PANEL | {
        "aisle": "string"
    }


def test_selects_latest_committed_snapshot(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no finished train_sample_"):
        find_snapshot(spark, str(tmp_path))
    for label in (9, 5):
        write_snapshot(make_panel(spark, make_series([label])), str(tmp_path), label)
    mark_uncommitted(tmp_path / "train_sample_5.parquet")
    for name in ("train_sample_1", "train_sample_2", "other"):
        pq.write_table(
            arrow_table(PANEL, make_series([len(name)])), tmp_path / f"{name}.parquet"
        )
    mtimes = {
        "train_sample_9": 10,
        "train_sample_1": 20,
        "train_sample_2": 20,
        "train_sample_5": 30,
        "other": 40,
    }
    for name, mtime in mtimes.items():
        for path in (
            tmp_path / f"{name}.parquet",
            *tmp_path.glob(f"{name}.parquet/**/*"),
        ):
            os.utime(path, (mtime, mtime))
    assert find_snapshot(spark, str(tmp_path)).name == "train_sample_2"
    write_snapshot(make_panel(spark, make_series([4])), str(tmp_path), 9)
    assert values(read_snapshot(spark, str(tmp_path)), "sale_amount") == [4]


def test_snapshot_at_explicit_path_must_be_committed(spark, tmp_path):
    path = tmp_path / "train_sample_1.parquet"
    make_panel(spark, make_series([1])).write.parquet(str(path))
    assert values(read_snapshot(spark, str(path)), "sale_amount") == [1]
    mark_uncommitted(path)
    with pytest.raises(MissingInputError, match="no finished"):
        find_snapshot(spark, str(path))


def test_failed_rerun_preserves_last_committed_snapshot_and_report(spark, output):
    valid_df = make_panel(spark, make_series([1]))
    failing_df = valid_df.repartition(1).withColumn(
        "dt", F.raise_error("made-up failure").cast("date")
    )
    for write in (
        lambda df: write_snapshot(df, output, 1),
        lambda df: NOTES.write(df, output),
    ):
        write(valid_df)
        with pytest.raises(Exception, match="made-up failure"):
            write(failing_df)
    assert (
        values(read_snapshot(spark, output), "dt")
        == values(NOTES.read(spark, output), "dt")
        == [day(0)]
    )


def test_feed_snapshot_returns_latest_record_per_key(spark, output):
    feed_df = table(
        spark, PANEL_FEED, [make_feed_row(2, 0, 1.0), make_feed_row(1, 0, 2.0, hours=1)]
    )
    write_snapshot(feed_df.withColumn("dt", F.to_date("dt")), output, 2)
    assert values(read_snapshot(spark, output), "sale_amount") == [2]


def test_reads_snapshot_with_pandas_nanosecond_timestamps(spark, tmp_path):
    panel_table = arrow_table(PANEL, make_series([1, 2]))
    nanosecond_table = panel_table.set_column(
        2, "dt", panel_table["dt"].cast("timestamp[ns]")
    )
    pq.write_table(nanosecond_table, tmp_path / "train_sample_2.parquet")
    session = spark.newSession()
    session.conf.set(NANOSECONDS_SETTING, "true")
    assert values(read_snapshot(session, str(tmp_path)), "dt") == [day(0), day(1)]


def test_report_round_trips_and_is_replaced_on_rerun(spark, output):
    rows = [
        (day(2), 0.1 + 0.2, ' a, "b"\\\n é\r\n '),
        (day(0), None, None),
        (day(1), -1e-300, ""),
    ]
    schema = {name: NOTES.layout[name] for name in ("dt", "amount", "note")}
    NOTES.write(table(spark, schema, [{"dt": day(9)}]), output)
    report_df = NOTES.write(
        table(spark, schema, (dict(zip(schema, row)) for row in rows)), output
    )
    assert sorted(report_df.collect()) == sorted((*row, None) for row in rows)
    (part_file,) = max(Path(NOTES.path(output)).iterdir()).glob("*.csv")
    assert part_file.read_text().startswith(
        "dt,amount,note,spare\n2024-01-01,,,\n2024-01-02,"
    )


def test_uncommitted_report_is_not_read(spark, output):
    NOTES.write(table(spark, NOTES.layout, []), output)
    mark_uncommitted(NOTES.path(output))
    with pytest.raises(MissingInputError, match="notes is absent"):
        NOTES.read(spark, output)


def test_preview_contains_first_distinct_keys_with_serialized_arrays(spark, output):
    rows = make_series(range(15), hours_sale=[0.5, None])
    preview_df = write_preview(make_panel(spark, reversed(rows), rows), output, *KEY)
    assert values(preview_df, "sale_amount", "hours_sale") == [
        (amount, "[0.5,null]") for amount in range(10)
    ]


def test_reads_csv_bodies_and_tolerates_missing_dir(spark, tmp_path):
    (tmp_path / "run 1").mkdir()
    (tmp_path / "run 1" / "log.csv").write_text("dt,é\n", encoding="utf-8")
    (tmp_path / "readme.txt").write_text("not a report")
    assert [row.body for row in read_csv_bodies(spark, str(tmp_path)).collect()] == [
        "dt,é\n"
    ]
    assert read_csv_bodies(spark, str(tmp_path / "absent")).isEmpty()


def test_partitioned_table_overwrites_only_given_days_and_ignores_uncommitted_writes(
    spark, output
):
    partitioned_table = DayTable(spark, output)
    with pytest.raises(MissingInputError):
        partitioned_table.read()
    partitioned_table.replace_days(make_panel(spark, make_series([1, 2, 3])))
    partitioned_table.replace_days(make_panel(spark, make_series([-1, -2])))
    mark_uncommitted(max(Path(output).iterdir()))
    assert values(DayTable(spark, output).read(), "sale_amount") == [1, 2, 3]
    partitioned_table.replace_days(make_panel(spark, make_series([30, 40], start=2)))
    assert len(list(max(Path(output).iterdir()).glob("dt=*"))) == 2
    assert values(partitioned_table.read(), "sale_amount") == [1, 2, 30, 40]
    assert values(partitioned_table.read([day(1), day(9)]), "sale_amount") == [2]
