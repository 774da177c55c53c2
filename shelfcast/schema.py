"""Column names and table schemas shared by all jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import SchemaError

ColumnTypes = Mapping[str, str]

SERIES_KEY = ("store_id", "product_id")
KEY = (*SERIES_KEY, "dt")
TARGET = "sale_amount"

# Model input features. Saved models may reference them by index, so the order of FEATURES must not change.
CALENDAR_FEATURES = ("dayofweek", "is_weekend", "month")
HISTORY_FEATURES = ("lag_1", "lag_7", "roll_7_mean", "roll_30_mean")
PROMOTION = ("discount", "holiday_flag", "activity_flag")
WEATHER = ("precpt", "avg_temperature", "avg_humidity", "avg_wind_level")
HOURLY_FEATURES = ("instock_frac", "hours_sale_mean", "hours_sale_max")
REGRESSORS = (*PROMOTION, *WEATHER)
FEATURES = (*CALENDAR_FEATURES, *HISTORY_FEATURES, *REGRESSORS, *HOURLY_FEATURES)

LAGS = (1, 7)
MEAN_WINDOWS = (7, 30)
TAIL_LENGTH = max(*LAGS, *MEAN_WINDOWS)
HOLDOUT_DAYS = 30
HORIZON_DAYS = 14
HOURS_PER_DAY = 24
SEED = 42

KEY_SCHEMA = {"store_id": "bigint", "product_id": "bigint", "dt": "date"}
_REGRESSOR_SCHEMA = {
    "discount": "double",
    "holiday_flag": "int",
    "activity_flag": "int",
} | dict.fromkeys(WEATHER, "double")

PANEL = {
    **KEY_SCHEMA,
    "city_id": "bigint",
    "first_category_id": "bigint",
    "sale_amount": "double",
    "hours_sale": "array<double>",
    "hours_stock_status": "array<int>",
    **_REGRESSOR_SCHEMA,
}
RAW_PANEL = {**PANEL, "dt": "string"}
PANEL_FEED = {
    "feed_id": "bigint",
    "received_at": "timestamp",
    **RAW_PANEL,
    "note": "string",
}
HOURLY_FEED = {
    "reading_id": "bigint",
    "received_at": "timestamp",
    "store_id": "bigint",
    "product_id": "bigint",
    "hour_start": "timestamp",
    "hour_sale": "double",
    "stock_status": "int",
}
FEATURE_ROWS = {
    **KEY_SCHEMA,
    **dict.fromkeys(CALENDAR_FEATURES, "int"),
    **dict.fromkeys(HISTORY_FEATURES, "double"),
    **_REGRESSOR_SCHEMA,
    **dict.fromkeys(HOURLY_FEATURES, "double"),
    "sale_amount": "double",
}
FEATURE_TABLE = {
    **FEATURE_ROWS,
    **{
        name: PANEL_FEED[name]
        for name in ("city_id", "first_category_id", "feed_id", "received_at")
    },
    "hours_sale_len": "int",
    "hours_sale_sum": "double",
}
ISSUED_FORECASTS = {
    **KEY_SCHEMA,
    "model_label": "string",
    "origin_dt": "date",
    "pred": "double",
}
PLANNED_REGRESSORS = {
    "plan_id": "bigint",
    "planned_at": "timestamp",
    **KEY_SCHEMA,
    **_REGRESSOR_SCHEMA,
}
BACKTEST_LOG = {
    "run_id": "bigint",
    "dt": "date",
    "y_true": "double",
    "y_pred": "double",
    "logged_at": "timestamp",
}
REPORT_FILES = {
    "file_id": "bigint",
    "file_path": "string",
    "modified_at": "timestamp",
    "body": "string",
}
ADDITIVE_MODELS = {
    "model_id": "bigint",
    "published_at": "timestamp",
    "store_id": "bigint",
    "start_dt": "date",
    "intercept": "double",
    "slope": "double",
    "changepoints": "array<struct<dt:date,slope_change:double>>",
    **dict.fromkeys(("weekday_effects", "centers", "coefficients"), "array<double>"),
}
SAVED_MODELS = {
    "model_name": "string",
    "folder": "string",
    "model_type": "string",
    "created_at": "timestamp",
    "cutoff_date": "date",
    "features": "array<string>",
    "n_trees": "int",
    "base_score": "double",
}
MODEL_NODES = {
    "model_name": "string",
    "tree_no": "int",
    "node_no": "int",
    "feature": "string",
    "threshold": "double",
    "left_no": "int",
    "right_no": "int",
    "missing_left": "boolean",
    "gain": "double",
    "leaf_value": "double",
}

# Only city-level reports use this column, so tables may omit it.
OPTIONAL_COLUMNS = ("city_id",)

# Other writers store the same data in narrower or wider types, which are cast rather than rejected.
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_NUMERIC_TYPES = (*_INTEGER_TYPES, "float", "double")
_CASTABLE_TYPES = {
    "int": _INTEGER_TYPES,
    "bigint": _INTEGER_TYPES,
    "double": _NUMERIC_TYPES,
    "date": ("timestamp_ntz",),
    "array<int>": tuple(f"array<{name}>" for name in _INTEGER_TYPES),
    "array<double>": tuple(f"array<{name}>" for name in _NUMERIC_TYPES),
}


def to_ddl(schema: ColumnTypes) -> str:
    """Format ``schema`` as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def conform(df: DataFrame, schema: ColumnTypes, table_name: str) -> DataFrame:
    """Cast ``df`` to ``schema``, or raise a single ``SchemaError`` listing every missing or incompatible column.

    Extra columns pass through, and missing optional columns are filled with nulls. Fractional elements are rounded up
    when casting to an integer array, so that a positive stock status stays positive.
    """
    actual_types = dict(df.dtypes)
    errors, casts = [], {}
    for name, expected_type in schema.items():
        if name in OPTIONAL_COLUMNS and name not in actual_types:
            casts[name] = F.lit(None).cast(expected_type)
        elif name not in actual_types:
            errors.append(f"column {name} is absent")
        elif actual_types[name] == expected_type:
            continue
        elif actual_types[name] in _CASTABLE_TYPES.get(expected_type, ()):
            casts[name] = F.col(name).cast(expected_type)
        elif (
            expected_type == "array<int>"
            and actual_types[name] in _CASTABLE_TYPES["array<double>"]
        ):
            casts[name] = F.transform(name, _ceil_to_int)
        else:
            errors.append(f"column {name} is {actual_types[name]}, not {expected_type}")
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df.withColumns(casts) if casts else df


def _ceil_to_int(slot: Column) -> Column:
    return F.when(~F.isnan(slot), F.ceil(slot).try_cast("int"))
