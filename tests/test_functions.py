from __future__ import annotations

import csv
import datetime
import io
import random

import pytest
from pyspark.sql import functions as F

from shelfcast.functions import csv_text, dates, metrics
from shelfcast.functions.missing import replace_nan_with_null
from shelfcast.functions.sums import deterministic_sum
from shelfcast.operators.features import HOURLY_COLUMNS, summarise_hours
from tests.builders import NAN, day, instant, table, values


def evaluate(spark, dtype: str, inputs: list, expression) -> list:
    df = table(
        spark,
        {"number": "int", "x": dtype},
        ({"number": n, "x": x} for n, x in enumerate(inputs)),
    )
    return values(df.withColumn("result", expression), "result", order=["number"])


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(10, 12), (20, 16), (None, 1), (1, None)], (3.16228, 0.2, 0.2, 20.20202)),
        ([(0, 1)], (1, 2**52, 1000, 199.9998)),
        ([(0, 0)], (0, 0, 0, 0)),
    ],
)
def test_error_metrics_match_expected_values(spark, pairs, expected):
    df = table(
        spark, {"y": "double", "p": "double"}, ({"y": y, "p": p} for y, p in pairs)
    )
    metric_exprs = [
        metric("y", "p")
        for metric in (metrics.rmse, metrics.mape, metrics.mape_safe, metrics.smape)
    ]
    assert tuple(df.agg(*metric_exprs).first()) == pytest.approx(expected, rel=1e-5)


def test_deterministic_sum_is_order_independent_and_handles_large_values(spark):
    def compute_sum(*numbers: float | None) -> float | None:
        return (
            table(spark, {"x": "double"}, ({"x": x} for x in numbers))
            .agg(deterministic_sum("x"))
            .first()[0]
        )

    assert compute_sum(0.1, 0.2, 0.3) == compute_sum(0.3, None, 0.2, 0.1) == 0.6
    assert compute_sum(1e300, 1.0) == 1e300


def test_hourly_statistics_match_expected_values(spark):
    cases = [
        ([1, 0, 2, 0], [1, 0, 2, 0], (4, 3, 0.75, 2, 0.5)),
        ([1, NAN, 3, None], [1, None, 3, -1], (4, 4, 2, 3, 0.5)),
        ([NAN, NAN], [None, None], (2, 0, None, None, 0)),
        ([], [], (0, 0, None, None, None)),
        (None, None, (None, None, None, None, None)),
        ([-0.5] * 24, [1] * 18 + [0] * 6, (24, -12, -0.5, -0.5, 0.75)),
        ([2] * 23 + [NAN], [1] * 12 + [None] * 12, (24, 46, 2, 2, 0.5)),
    ]
    schema = {
        "dt": "date",
        "hours_sale": "array<double>",
        "hours_stock_status": "array<int>",
    }
    df = table(
        spark,
        schema,
        (dict(zip(schema, (day(n), *case[:2]))) for n, case in enumerate(cases)),
    )
    assert values(summarise_hours(df), *HOURLY_COLUMNS) == [case[2] for case in cases]
    assert (
        values(summarise_hours(df, positive_is_in_stock=False), "instock_frac")[5]
        == 0.25
    )


def test_parses_only_valid_dates_in_supported_formats(spark):
    valid_dates = [
        "2024-02-29",
        "  2024-02-29 ",
        "2024-02-29 00:00:00",
        "2024-02-29T23:59:59",
    ]
    # Synthetic malformed dates.
    invalid_dates = [
        "2023-02-29",
        "2024-2-29",
        "2024-02-29\n",
        "2024-02-29 24:00:00",
        "2024-02-29T",
        "2024-02",
        "",
        None,
    ]
    parsed = evaluate(
        spark, "string", valid_dates + invalid_dates, dates.parse_feed_date("x")
    )
    assert parsed == [datetime.date(2024, 2, 29)] * len(valid_dates) + [None] * len(
        invalid_dates
    )
    assert evaluate(
        spark, "string", valid_dates, dates.parse_date("x").isNotNull()
    ) == [True, False, False, False]


def test_week_starts_on_monday(spark):
    features = F.struct(
        *(value.alias(name) for name, value in dates.calendar_features("x").items())
    )
    assert evaluate(spark, "date", [day(0), day(4), day(5), day(34)], features) == [
        (0, 0, 1),
        (4, 0, 1),
        (5, 1, 1),
        (6, 1, 2),
    ]


def test_epoch_hours_map_to_utc_dates_regardless_of_session_timezone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    timestamps = [instant(-0.25), instant(0), instant(23.75)]
    utc_dates = evaluate(
        session,
        "timestamp",
        timestamps,
        dates.epoch_hour_to_date(dates.epoch_hour("x")),
    )
    assert utc_dates == [day(-1), day(0), day(0)]


def test_replaces_nan_with_null_and_preserves_array_shape(spark):
    schema = {"dt": "date", "odd `name`.x": "double", "slots": "array<double>"}
    rows = [(day(0), NAN, [NAN, 1.0, None]), (day(1), 2.0, []), (day(2), None, None)]
    cleaned_df = replace_nan_with_null(
        table(spark, schema, (dict(zip(schema, row)) for row in rows)), slots=True
    )
    assert sorted(cleaned_df.collect()) == [
        (day(0), None, [None, 1.0, None]),
        (day(1), 2.0, []),
        (day(2), None, None),
    ]


def test_csv_writer_fields_round_trip(spark):
    rng = random.Random(3)
    records = [
        ["".join(rng.choices('a, "é', k=rng.randint(0, 4))) for _ in range(3)]
        for _ in range(300)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    fields = F.transform(csv_text.split_fields(F.col("x")), csv_text.unquote)
    assert evaluate(spark, "string", buffer.getvalue().splitlines(), fields) == records
    # Synthetic lines with malformed quoting.
    assert (
        evaluate(spark, "string", ['"open,1', 'a"b,1', '"a"b,1', '"a" ,1'], fields)
        == [None] * 4
    )


def test_parses_only_finite_decimal_numbers(spark):
    texts = [
        "1",
        "-1.5",
        "+.5",
        "2.",
        "1E-2",
        " 1",
        "1d",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        ".",
        "",
    ]
    assert (
        evaluate(spark, "string", texts, csv_text.parse_number(F.col("x")))
        == [1, -1.5, 0.5, 2, 0.01] + [None] * 8
    )
