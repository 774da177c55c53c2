"""Deterministic sums for results that must be reproducible across runs."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, Row
from pyspark.sql import functions as F

_DECIMAL_LIMIT = 1e25


def deterministic_sum(column: str) -> Column:
    """Sum a column to twelve decimal places, independent of task completion order.

    The low-order bits of a floating-point sum depend on that order, which can change the choice between tied splits
    or boosting rounds. Falls back to summing doubles when the values are too large for a decimal.
    """
    return F.expr(
        f"if(sum(abs({column})) < {_DECIMAL_LIMIT}, double({_decimal_sum_sql(column)}), sum({column}))"
    )


def subtotal(column: str) -> Column:
    """Return one group's partial aggregate of a :func:`deterministic_sum`, to be merged by :func:`add_subtotals`."""
    return F.expr(
        f"struct(sum(abs({column})) AS size, {_decimal_sum_sql(column)} AS exact, sum({column}) AS rough)"
    )


def add_subtotals(subtotals: Sequence[Row]) -> float:
    """Merge per-group partial aggregates into the :func:`deterministic_sum` of all their rows."""
    if sum(row.size for row in subtotals) < _DECIMAL_LIMIT:
        return float(sum(Fraction(row.exact) for row in subtotals))
    return sum(row.rough for row in subtotals)


def _decimal_sum_sql(column: str) -> str:
    return f"try_sum(try_cast({column} AS decimal(38, 12)))"
