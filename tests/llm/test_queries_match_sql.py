"""Test the corpus queries that have a SQL equivalent against that SQL, on generated and edge-case tables."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.llm import queries
from shelfcast.session import run_concurrently
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import make_edge_case_documents, generate_prose


@pytest.fixture(scope="module")
def awkward_corpus(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus with edge-case rows and cases on both sides of each threshold."""
    question = generate_prose(1, 30)
    texts = [
        f"{generate_prose(2, 40)}\n{question.upper()}?",
        f"{generate_prose(3, 38)} Capital, city!",
        f"{generate_prose(4, 39)} capital city",
    ]
    texts += [
        f"{generate_prose(seed, 30)}\n{' ' * seed}In TEN documents\r\n\nin ten documents"
        for seed in range(10, 20)
    ]
    texts += [
        f"in nine documents\n{generate_prose(seed, 30)}\nin nine documents"
        for seed in range(20, 29)
    ]
    texts += [
        "a b c d e",
        "a b c d e f",
        "a b c d e f g",
        "p q r s",
        "p q r s t",
        "ONE",
        generate_prose(5, 5000),
    ]
    items = {
        "item_id": [10, 9, 9, None, 2, 3, 4],
        "text": [question] * 3 + ["école", "capital city", "?!", None],
    }
    data_dir = tmp_path_factory.mktemp("awkward-corpus")
    pq.write_table(
        make_edge_case_documents(spark, texts)[0].toArrow(),
        data_dir / "documents.parquet",
    )
    pq.write_table(pa.table(items), data_dir / "benchmark.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "statement", "caught"),
    [
        pytest.param(
            queries.decontamination,
            queries.DECONTAMINATION_SQL,
            "contaminated",
            id="decontamination",
        ),
        pytest.param(
            queries.near_duplicates,
            queries.NEAR_DUPLICATES_SQL,
            "kept",
            id="near_duplicates",
        ),
        pytest.param(
            queries.line_dedup, queries.LINE_DEDUP_SQL, "n_dropped", id="line_dedup"
        ),
    ],
)
def test_query_matches_reference_sql(
    spark, medium_data, awkward_corpus, query, statement, caught
):
    def assert_matches_sql(data_dir: str) -> None:
        expected = run_sql(statement, data_dir)
        assert_same_rows(query(spark, data_dir), expected)
        assert set(map(bool, expected[caught].to_pylist())) == {False, True}

    run_concurrently(
        spark,
        lambda: assert_matches_sql(medium_data),
        lambda: assert_matches_sql(awkward_corpus),
    )
