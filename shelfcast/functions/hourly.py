"""Statistics over the hourly arrays in a panel row.

Spark interprets higher-order functions element by element, which would make these the most expensive expressions in
a feature build. Nearly every row is a complete day of 24 readings, so that case is unrolled into plain arithmetic
that supports codegen. Higher-order functions are only a fallback for the remaining rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.schema import HOURS_PER_DAY


def complete_day_sum(array_col: str) -> Column:
    """Sum a 24-element array. Return null for any other length, or if any element is null or NaN."""
    return F.expr(f"nanvl({_complete_day_sum_sql(array_col, '{}')}, NULL)")


def slot_statistics(array_col: str, precomputed_sum: Column) -> dict[str, Column]:
    """Return the length, sum, mean and maximum of an array, given its :func:`complete_day_sum`.

    Null and NaN elements count towards the length only. All four statistics are null for a null array.
    """
    valid_values = F.when(precomputed_sum.isNotNull(), F.col(array_col)).otherwise(
        F.filter(array_col, lambda x: x.isNotNull() & ~F.isnan(x))
    )
    total = F.coalesce(
        precomputed_sum, F.aggregate(valid_values, F.lit(0.0), lambda acc, x: acc + x)
    )
    return {
        "len": F.array_size(array_col),
        "sum": total,
        "mean": F.try_divide(total, F.array_size(valid_values)),
        "max": F.array_max(valid_values),
    }


def positive_fraction(array_col: str) -> Column:
    """Return the fraction of positive elements in an integer array, or null for a null or empty array."""
    positive_count = F.coalesce(
        F.expr(_complete_day_sum_sql(array_col, "int({} > 0)")),
        F.array_size(F.filter(array_col, lambda x: x > 0)),
    )
    return F.try_divide(positive_count, F.array_size(array_col))


def _complete_day_sum_sql(array_col: str, term_template: str) -> str:
    sum_sql = " + ".join(
        term_template.format(f"{array_col}[{hour}]") for hour in range(HOURS_PER_DAY)
    )
    return f"if(array_size({array_col}) = {HOURS_PER_DAY}, {sum_sql}, NULL)"
