"""Named queries over a directory of input tables. Each takes ``(spark, data)`` and returns a DataFrame.

Queries that run a job write its output to a new directory under ``spark.checkpoint.dir``. Where a query can be expressed
in SQL, a ``*_SQL`` constant next to it holds the DuckDB equivalent, and the tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def find_queries() -> dict[str, Query]:
    """Discover this package's public functions that take ``(spark, data)`` and return a DataFrame, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function, eval_str=True)
    return (
        list(signature.parameters)[:2] == ["spark", "data"]
        and signature.return_annotation is DataFrame
    )
