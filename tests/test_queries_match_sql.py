"""Compare every query expressible in SQL against its reference SQL, on generated and edge-case data."""

from __future__ import annotations

import inspect

import pytest

from shelfcast.queries import find_queries
from shelfcast.session import run_concurrently
from tests.comparison import assert_same_rows, run_sql

QUERIES = find_queries()


def get_reference_sql(name: str) -> str | None:
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, small_data, awkward_data, name):
    def compare_results(data_dir: str) -> int:
        expected = run_sql(get_reference_sql(name), data_dir)
        assert_same_rows(QUERIES[name](spark, data_dir), expected)
        return expected.num_rows

    _, edge_case_row_count = run_concurrently(
        spark,
        lambda: compare_results(small_data),
        lambda: compare_results(awkward_data),
    )
    assert edge_case_row_count > 0
