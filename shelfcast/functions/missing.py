"""Consistent missing-value handling: NaN is converted to null on input, and an empty sum is zero."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nan_to_null(value: Column | str) -> Column:
    return F.nanvl(value, F.lit(None))


def replace_nan_with_null(df: DataFrame, *, slots: bool = False) -> DataFrame:
    """Replace NaN with null in every double column and, if ``slots`` is set, in ``array<double>`` elements."""

    def build_select_expr(name: str, data_type: str) -> str:
        if data_type == "double":
            return f"nanvl({name}, NULL) AS {name}"
        if slots and data_type == "array<double>":
            return (
                f"if(array_contains({name}, double('NaN')), transform({name}, slot -> nanvl(slot, NULL)), {name})"
                f" AS {name}"
            )
        return name

    return df.selectExpr(
        *(
            build_select_expr(f"`{name.replace('`', '``')}`", data_type)
            for name, data_type in df.dtypes
        )
    )


def add_placeholder_rows(
    df: DataFrame, column: str, values: Iterable[str]
) -> DataFrame:
    """Append one row per value, with all other columns null, so grouping by ``column`` includes empty groups."""
    placeholders_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(column)
    )
    return df.unionByName(placeholders_df, allowMissingColumns=True)


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0.0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is zero within rounding error."""
    return F.when(F.round(denominator, 9) != 0, F.try_divide(numerator, denominator))
