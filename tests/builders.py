"""Builders for small test datasets. Columns omitted from a row default to null."""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.ensemble import PLAIN_MODEL_TYPE, BoostedModel
from shelfcast.models.trees import LEAF, NODE
from shelfcast.schema import ADDITIVE_MODELS, FEATURE_ROWS, FEATURES, PANEL, ColumnTypes

MONDAY = datetime.date(2024, 1, 1)
NAN = float("nan")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
    ADDITIVE_MODELS["changepoints"]: pa.list_(
        pa.struct({"dt": pa.date32(), "slope_change": pa.float64()})
    ),
}


def day(offset: int) -> datetime.date:
    """Return the date ``offset`` days after Monday, 2024-01-01."""
    return MONDAY + datetime.timedelta(offset)


def instant(hours: float) -> datetime.datetime:
    return datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC) + datetime.timedelta(
        hours=hours
    )


def arrow_table(schema: ColumnTypes, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in schema.items()}
        ),
    )


def table(spark: SparkSession, schema: ColumnTypes, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def make_series(
    sales: Sequence[float | None],
    store: int = 1,
    product: int = 1,
    start: int = 0,
    **columns,
) -> list[dict]:
    """Build panel rows for one series on consecutive days."""
    return [
        {
            "store_id": store,
            "product_id": product,
            "dt": day(start + offset),
            "sale_amount": amount,
            **columns,
        }
        for offset, amount in enumerate(sales)
    ]


def make_panel(spark: SparkSession, *row_batches: Iterable[dict]) -> DataFrame:
    return table(spark, PANEL, (row for batch in row_batches for row in batch))


def make_feed_row(
    feed_id: int, dt: int | str | None, sales: float | None, hours: float = 0, **columns
) -> dict:
    """Build a feed row for store 1 and product 1, received ``hours`` after the start of 2024."""
    key = {
        "store_id": 1,
        "product_id": 1,
        "dt": day(dt).isoformat() if isinstance(dt, int) else dt,
    }
    return {
        "feed_id": feed_id,
        "received_at": instant(hours),
        **key,
        "sale_amount": sales,
        **columns,
    }


def make_store_model(
    model_id: int, store: int | None, hours: float = 0, **terms
) -> dict:
    """Build a published additive model row.

    Defaults to an intercept of 100 on day 0, a slope of 1 per day and weekday effects from 0 (Monday) to 6 (Sunday).
    """
    metadata = {"model_id": model_id, "published_at": instant(hours), "store_id": store}
    trend = {"start_dt": day(0), "intercept": 100.0, "slope": 1.0, "changepoints": []}
    effects = {
        "weekday_effects": list(range(7)),
        "centers": [0.5] * 7,
        "coefficients": [-10, 0, 0, 2, 0, 0, 4],
    }
    return metadata | trend | effects | terms


def make_synthetic_feature_rows(n_series: int = 60, n_days: int = 50) -> list[dict]:
    """Generate feature rows whose sales depend on ``lag_1``, ``discount < 0.3`` and whether ``precpt`` is null.

    All other features are uninformative.
    """
    rng = np.random.default_rng(7)
    rows = []
    for product in range(n_series):
        for day_offset in range(n_days):
            row = {
                name: rng.random() if FEATURE_ROWS[name] == "double" else 0
                for name in FEATURES
            }
            row["precpt"] = None if rng.random() < 0.2 else row["precpt"]
            sales = (
                10 * row["lag_1"]
                + 3 * (row["discount"] < 0.3)
                + 2 * (row["precpt"] is None)
            )
            key = {
                "store_id": product % 3,
                "product_id": product,
                "dt": day(day_offset),
            }
            rows.append(key | row | {"sale_amount": sales + rng.normal(0, 0.1)})
    return rows


def make_stump(
    feature: str,
    threshold: float,
    left_value: float,
    right_value: float,
    missing_left: bool = True,
) -> np.ndarray:
    split = (FEATURES.index(feature), threshold, missing_left, 1, 2, 0, 1)
    return np.array(
        [
            split,
            *(
                (0, 0, False, LEAF, LEAF, value, 0)
                for value in (left_value, right_value)
            ),
        ],
        NODE,
    )


def make_boosted_model(
    *trees: np.ndarray, base_score: float = 0.0, model_type: str = PLAIN_MODEL_TYPE
) -> BoostedModel:
    return BoostedModel(model_type, FEATURES, base_score, trees, MONDAY)


def values(df: DataFrame, *columns: str, order: Sequence[str] = ("dt",)) -> list:
    """Collect ``columns`` sorted by ``order``, as scalars for a single column or tuples for multiple columns."""
    rows = df.orderBy(*order).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]
