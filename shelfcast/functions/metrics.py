"""Forecast error metrics as aggregate expressions.

Each works with any ``groupBy``, or as a running metric over a window. Rows with a null actual or prediction are
skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Guard against division by zero sales: two denominator floors for MAPE and an additive epsilon for sMAPE.
MACHINE_EPSILON = 2.0**-52
SAFE_FLOOR = 1e-3
SMAPE_EPSILON = 1e-6


def rmse(actual: str, predicted: str, over: WindowSpec | None = None) -> Column:
    """Compute the root mean squared error."""
    error = F.col(predicted) - F.col(actual)
    return F.sqrt(_apply_window(F.avg(error * error), over))


def mape(
    actual: str,
    predicted: str,
    over: WindowSpec | None = None,
    floor: float = MACHINE_EPSILON,
) -> Column:
    """Compute the mean absolute percentage error as a ratio. A single zero actual can dominate the result."""
    relative_error = F.abs(F.col(predicted) - F.col(actual)) / F.greatest(
        F.abs(actual), F.lit(floor)
    )
    return _apply_window(F.avg(relative_error), over)


def mape_safe(actual: str, predicted: str, over: WindowSpec | None = None) -> Column:
    """Compute :func:`mape` with a higher denominator floor to limit the impact of zero actuals."""
    return mape(actual, predicted, over, SAFE_FLOOR)


def smape(actual: str, predicted: str, over: WindowSpec | None = None) -> Column:
    """Compute the symmetric mean absolute percentage error, from 0 to 200."""
    relative_error = (
        2
        * F.abs(F.col(predicted) - F.col(actual))
        / (F.abs(actual) + F.abs(predicted) + SMAPE_EPSILON)
    )
    return 100 * _apply_window(F.avg(relative_error), over)


def pair_count(actual: str, predicted: str, over: WindowSpec | None = None) -> Column:
    """Count the rows where both the actual and the prediction are non-null."""
    return _apply_window(F.count(F.col(predicted) - F.col(actual)), over)


def error_columns(actual: str, predicted: str) -> list[Column]:
    """Return the three leaderboard metrics. The ``mape`` column uses :func:`mape_safe`."""
    return [
        rmse(actual, predicted).alias("rmse"),
        mape_safe(actual, predicted).alias("mape"),
        smape(actual, predicted).alias("smape"),
    ]


def _apply_window(agg_expr: Column, window: WindowSpec | None) -> Column:
    return agg_expr if window is None else agg_expr.over(window)
