"""Generate a small data directory covering the data quality issues and edge cases the input tables may contain.

All data, including the malformed dates and CSV content, is synthetic.
"""

from __future__ import annotations

import itertools
import random
from pathlib import Path

import pyarrow.parquet as pq

from shelfcast import schema
from tests.builders import NAN, arrow_table, day, instant, make_store_model

LAST_DAY = 70
SERIES_DAYS = {
    **{(1, product): range(LAST_DAY + 1) for product in range(1, 19)},
    (-2, 1): [
        day_offset
        for day_offset in range(LAST_DAY + 1)
        if day_offset % 9 not in (2, 3, 4)
    ],
    (-2, 2**40): range(20),
    (10, 1): range(LAST_DAY - 6, LAST_DAY + 1),
    (10, 2): range(LAST_DAY - 7, LAST_DAY + 1),
    (10, 3): range(LAST_DAY - 12, LAST_DAY - 1),
    (9, 1): range(LAST_DAY + 1),
    (7, 1): [LAST_DAY + 2],
}
DELIVERED_DATES = (
    "  2024-03-12 ",
    "2024-03-12T23:59:59",
    "2024-03-13 00:00:00",
    "2024-02-29",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "2023-02-29",
    "2024-3-12",
    "2024-03-12\n",
    "\t2024-03-12",
    "2024-03-12t01:00:00",
    "2024-03-12  01:00:00",
    "2024-03-12 24:00:00",
    "2024-03-12 23:59:60",
    "2024-03-12T01:00:00Z",
    "２０２４-03-12",
    "12.03.2024",
    "0000-01-01",
    "",
    None,
)
REPORT_BODIES = (
    None,
    "",
    "dt,y_true,y_pred",
    "\ndt,y_true,y_pred\n2024-02-20,1,2",
    '\N{ZERO WIDTH NO-BREAK SPACE}"y_pred",note,dt,y_true\r\n2,"a, ""b""",2024-02-20,1\r\n\r\n,,2024-02-21,""\r\n',
    "dt,y_true,y_true,y_pred\n2024-02-20,1,1,2\n",
    "dt,Y_TRUE,y_pred\n2024-02-20,1,2\n",
    'dt,y_true,y_pred,"open\n2024-02-20,1,2,3\n',
    "dt,y_true,y_pred\n2024-02-16,5,6\n2024-02-01,0,1\n2024-02-16,7,9\n2024-03-01,1,1\n2024-02-15,,3",
    "dt,y_true,y_pred\n2024-02-20,+1.,-.5e1\n2024-02-21,1e999,1\n2024-02-22,NaN,1\n2024-02-23, 1,1\n2024-02-24,1d,1",
    "dt,y_true,y_pred\n2024-02-30,1,1\n 2024-02-20,1,1\n2024-02-20,1\n2024-02-20,1,1,\n \n2024-02-25,1,1\r",
    'dt,y_true,y_pred,note\n2024-02-20,1,1,"a"b\n2024-02-21,1,1,a"b\n2024-02-22,1,1,"'
    + 'x"",' * 20_000
    + '"',
)


def write_edge_case_tables(data_dir: Path) -> str:
    rng = random.Random(1)
    models, nodes = _make_saved_models(rng)
    tables = {
        "demand_panel": (schema.PANEL, _with_duplicates(rng, _make_panel(rng))),
        "panel_feed": (schema.PANEL_FEED, _with_duplicates(rng, _make_feed(rng))),
        "hourly_feed": (schema.HOURLY_FEED, _with_duplicates(rng, _make_readings(rng))),
        "issued_forecasts": (
            schema.ISSUED_FORECASTS,
            _with_duplicates(rng, _make_forecasts(rng)),
        ),
        "planned_regressors": (schema.PLANNED_REGRESSORS, _make_plans(rng)),
        "backtest_log": (
            schema.BACKTEST_LOG,
            _with_duplicates(rng, _make_backtest_logs(rng)),
        ),
        "report_files": (schema.REPORT_FILES, _make_reports()),
        "saved_models": (schema.SAVED_MODELS, models),
        "model_nodes": (schema.MODEL_NODES, nodes),
        "additive_models": (schema.ADDITIVE_MODELS, _make_store_models()),
    }
    for name, (table_schema, rows) in tables.items():
        pq.write_table(
            arrow_table(table_schema, rng.sample(rows, len(rows))),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def _make_store_models() -> list[dict]:
    changepoints = [
        {"dt": day(day_offset), "slope_change": 0.25}
        for day_offset in (LAST_DAY + 9, 5, 5, 999)
    ]
    invalid_overrides = [
        {"slope": NAN},
        {"start_dt": None},
        {"changepoints": None},
        *(
            {"changepoints": [changepoint]}
            for changepoint in (
                None,
                {"slope_change": 1.0},
                {"dt": day(1), "slope_change": NAN},
            )
        ),
        {"weekday_effects": [0] * 6},
        {"centers": [0] * 6 + [None]},
        {"coefficients": [0] * 6 + [NAN]},
    ]
    valid_models = [
        make_store_model(index, store, changepoints=changepoints)
        for index, store in enumerate([1, 1, -2, 10, 404, None])
    ]
    invalid_models = [
        make_store_model(20 + index, 1, hours=9, **overrides)
        for index, overrides in enumerate(invalid_overrides)
    ]
    return [
        *valid_models,
        make_store_model(10, 1, hours=-1),
        make_store_model(11, 9),
        *invalid_models,
    ]


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate 5% of the rows and simulate skew by repeating one row until it is about a third of the table."""
    return (
        rows
        + rng.sample(rows, len(rows) // 20)
        + [rows[len(rows) // 2]] * (len(rows) // 2)
    )


def _random_measure(rng: random.Random, max_value: float = 10) -> float | None:
    return rng.choices(
        [round(rng.uniform(-0.05 * max_value, max_value), 3), 0.0, None, NAN],
        [90, 4, 3, 3],
    )[0]


def _random_regressors(rng: random.Random) -> dict:
    flags = {
        name: rng.choices([0, 1, 2, None], [70, 24, 3, 3])[0]
        for name in ("holiday_flag", "activity_flag")
    }
    return (
        {name: _random_measure(rng) for name in schema.WEATHER}
        | flags
        | {"discount": _random_measure(rng, 1)}
    )


def _random_measures(rng: random.Random, store: int, product: int) -> dict:
    lengths = [
        rng.choices([24, 23, 48, 0, None], [80, 5, 5, 5, 5])[0] for _ in range(2)
    ]
    sample_hourly_sale = rng.choices(
        [rng.random, lambda: _random_measure(rng, 1), lambda: NAN], [70, 25, 5]
    )[0]
    statuses = rng.choice([(0, 1), (0, 1, 2, -1, None)])
    return _random_regressors(rng) | {
        "city_id": None if rng.random() < 0.1 else store,
        "first_category_id": None if rng.random() < 0.1 else product,
        "sale_amount": _random_measure(rng),
        "hours_sale": (
            None
            if lengths[0] is None
            else [sample_hourly_sale() for _ in range(lengths[0])]
        ),
        "hours_stock_status": (
            None if lengths[1] is None else rng.choices(statuses, k=lengths[1])
        ),
    }


def _make_panel(rng: random.Random) -> list[dict]:
    rows = []
    for (store, product), day_offsets in SERIES_DAYS.items():
        for day_offset in set(day_offsets) - {17, 55}:
            row = {
                "store_id": store,
                "product_id": product,
                "dt": day(day_offset),
            } | _random_measures(rng, store, product)
            if store == 9:
                row |= {"sale_amount": 0.0, "precpt": 0.1, "avg_humidity": None}
            elif product == 1 and 20 <= day_offset < 55:
                row["sale_amount"] = None
            elif product > 12:
                row["sale_amount"] = round(rng.uniform(0, 10), 3)
            rows.append(row)
    return rows


def _make_feed(rng: random.Random) -> list[dict]:
    keys = [(1, 1, raw_date) for raw_date in DELIVERED_DATES] + [
        (None, None, None),
        (1, None, "2024-03-12"),
    ]
    keys += [
        (
            *rng.choice([*SERIES_DAYS, (99, 99)]),
            day(rng.randint(LAST_DAY - 16, LAST_DAY + 5)).isoformat(),
        )
        for _ in range(400)
    ]
    return [
        {"feed_id": feed_id, "received_at": instant(rng.randint(0, 5))}
        | {"note": 'a, "b"\\\n é' if feed_id % 7 else None}
        | dict(zip(schema.KEY, key))
        | _random_measures(rng, key[0], key[1])
        for feed_id, key in enumerate(keys)
    ]


def _make_readings(rng: random.Random) -> list[dict]:
    return [
        {
            "reading_id": reading_id,
            "received_at": instant(rng.randint(0, 5)),
            "store_id": rng.choices([1, 2, None], [70, 27, 3])[0],
            "product_id": rng.choices([1, 2, None], [50, 47, 3])[0],
            "hour_start": (
                instant(rng.randint(0, 170) + rng.choice([0, 0.5]))
                if reading_id % 40
                else None
            ),
            "hour_sale": rng.choice([0.0, 0.5, 1.5, -0.5, None, NAN]),
            "stock_status": rng.choice([0, 1, 1, None]),
        }
        for reading_id in range(700)
    ]


def _make_forecasts(rng: random.Random) -> list[dict]:
    runs = [
        ("champion", 52),
        ("champion", 59),
        ("champion", 66),
        ("Champion ", 55),
        ("Naive", 50),
        ("Naive", 57),
    ]
    runs += [("", 56)]
    return [
        {"store_id": store, "product_id": product, "dt": day(origin + horizon)}
        | {"model_label": label, "origin_dt": day(origin), "pred": _random_measure(rng)}
        for (label, origin), (store, product) in itertools.product(
            runs, [*SERIES_DAYS, (99, 99)]
        )
        if rng.random() < 0.9
        for horizon in range(1, 15)
    ] + [
        {
            "store_id": 1,
            "product_id": 1,
            "dt": day(60),
            "model_label": "silent",
            "origin_dt": day(59),
            "pred": None,
        }
    ]


def _make_plans(rng: random.Random) -> list[dict]:
    return [
        {
            "plan_id": plan_id,
            "planned_at": instant(rng.randint(0, 2)),
            "dt": day(LAST_DAY + rng.randint(0, 15)),
        }
        | dict(
            zip(
                schema.SERIES_KEY,
                rng.choice([(1, 2), (1, 3), (-2, 2**40), (10, 1), (99, 99), (None, 1)]),
            )
        )
        | _random_regressors(rng)
        for plan_id in range(200)
    ]


def _make_backtest_logs(rng: random.Random) -> list[dict]:
    runs = [range(30, 70), range(50, 51), range(0, 40), range(60, 70), range(20, 60, 3)]
    rows = [
        {
            "run_id": run_id,
            "dt": day(day_offset),
            "y_true": _random_measure(rng),
            "y_pred": _random_measure(rng),
        }
        | {"logged_at": instant(rng.randint(0, 99))}
        for run_id, day_offsets in enumerate(runs)
        for day_offset in day_offsets
    ]
    return rows + [
        {
            "run_id": 9,
            "dt": day(50),
            "y_true": NAN,
            "y_pred": 1.0,
            "logged_at": instant(0),
        }
    ]


def _make_reports() -> list[dict]:
    stale_body = "dt,y_true,y_pred\n2024-02-28,9,9\n"
    return [
        {"file_id": 10 * index + version, "file_path": f"läufe/{index} x.csv"}
        | {"modified_at": instant(hours), "body": version_body}
        for index, body in enumerate(REPORT_BODIES)
        for version, (hours, version_body) in enumerate(
            [(1, stale_body), (1, body), (0, stale_body)]
        )
    ]


def _make_saved_models(rng: random.Random) -> tuple[list[dict], list[dict]]:
    legacy_features = schema.FEATURES[13::-1]
    model_specs = [
        ("current/deep", "boosted_early_stop", schema.FEATURES, 6, 6),
        ("current/plain", "boosted", schema.FEATURES, 45, 45),
        ("staging/deep", "boosted_early_stop", schema.FEATURES, 4, 2),
        ("staging/b", "boosted", schema.FEATURES, 1, 1),
        ("staging/a", "boosted", schema.FEATURES, 2, 2),
        ("archive/deep", "boosted_early_stop", legacy_features, 3, 3),
        ("archive/other", "linear", schema.FEATURES, 1, 1),
        ("scratch/plain", "boosted", schema.FEATURES, 3, 0),
    ]
    models, nodes = [], []
    for index, (name, model_type, features, n_trees, n_stored_trees) in enumerate(
        model_specs
    ):
        record = (
            name,
            name.split("/")[0],
            model_type,
            instant(0),
            day(index),
            features,
            n_trees,
            4.5,
        )
        models.append(dict(zip(schema.SAVED_MODELS, record)))
        feature_names = (
            [f"f{feature_index}" for feature_index in range(len(features))]
            if index % 2
            else features
        )
        for tree_no in range(n_stored_trees):
            tree = _make_subtree(rng, feature_names, 0, tree_no % 4)
            nodes += [{"model_name": name, "tree_no": tree_no} | node for node in tree]
    return models, nodes


def _make_subtree(
    rng: random.Random, features: list[str], node_no: int, depth: int
) -> list[dict]:
    """Build a random subtree with non-contiguous node numbers, numbering right children before left children."""
    node = {
        "node_no": node_no,
        "feature": "",
        "threshold": 0.0,
        "missing_left": False,
        "gain": 0.0,
        "leaf_value": 0.0,
    }
    if depth == 0:
        return [
            node | {"left_no": -1, "right_no": -1, "leaf_value": rng.uniform(-1, 1)}
        ]
    left, right = 3 * node_no + 3, 3 * node_no + 1
    split = {
        "feature": rng.choice(features),
        "threshold": rng.choice([1.0, rng.uniform(0, 6)]),
    }
    split |= {
        "missing_left": rng.random() < 0.5,
        "gain": rng.random(),
        "left_no": left,
        "right_no": right,
    }
    return [
        node | split,
        *_make_subtree(rng, features, left, depth - 1),
        *_make_subtree(rng, features, right, depth - 1),
    ]
