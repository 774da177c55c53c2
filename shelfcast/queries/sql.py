"""DuckDB fragments shared by the reference SQL that the queries are tested against."""

from shelfcast.schema import FEATURES, REGRESSORS, WEATHER

KEY = "store_id, product_id, dt"
REGRESSOR_LIST = ", ".join(REGRESSORS)
FEATURE_LIST = ", ".join(FEATURES)


def nan_to_null(expr: str) -> str:
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def select_nan_as_null(*columns: str) -> str:
    return f"* REPLACE ({', '.join(f'{nan_to_null(column)} AS {column}' for column in columns)})"


def rmse(actual: str, pred: str, over_clause: str = "") -> str:
    return f"sqrt(avg(({pred} - {actual}) ^ 2) {over_clause})"


def mape(actual: str, pred: str, over_clause: str = "", floor: str = "0.001") -> str:
    return (
        f"avg(abs({pred} - {actual}) / greatest(abs({actual}), {floor})) {over_clause}"
    )


def smape(actual: str, pred: str) -> str:
    return f"100 * avg(2 * abs({pred} - {actual}) / (abs({actual}) + abs({pred}) + 0.000001))"


def errors(actual: str, pred: str) -> str:
    return f"{rmse(actual, pred)} AS rmse, {mape(actual, pred)} AS mape, {smape(actual, pred)} AS smape"


EPSILON = "pow(2, -52)"
MEASURES_WITHOUT_NAN = select_nan_as_null("sale_amount", "discount", *WEATHER)
STORED_PANEL = f"(SELECT {MEASURES_WITHOUT_NAN} FROM demand_panel)"
PANEL = f"(SELECT DISTINCT ON ({KEY}) * FROM {STORED_PANEL})"
ISSUED = f"(SELECT DISTINCT {select_nan_as_null('pred')} FROM issued_forecasts)"
