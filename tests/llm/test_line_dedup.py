from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from shelfcast.llm.line_dedup import build_line_index, drop_common_lines
from shelfcast.llm.perfect_hash import CountTable
from tests.llm.corpora import (
    make_edge_case_documents,
    documents,
    collect_in_order,
    generate_prose,
)


def reference_dedup(texts: list[str | None], min_docs: int) -> list[dict]:
    def normalize(line: str) -> bytes:
        return line.strip(" \t\n\x0b\x0c\r").encode().lower()

    lines_by_doc = [(text or "").split("\n") for text in texts]
    doc_freqs = Counter(
        key for lines in lines_by_doc for key in set(map(normalize, lines)) if key
    )
    retained_by_doc = [
        [line for line in lines if doc_freqs[normalize(line)] < min_docs]
        for lines in lines_by_doc
    ]
    return [
        {
            "text": text and "\n".join(retained),
            "n_lines": len(lines),
            "n_dropped": len(lines) - len(retained),
        }
        for text, lines, retained in zip(texts, lines_by_doc, retained_by_doc)
    ]


@pytest.mark.parametrize("size", [1, 2, 50_000])
def test_count_table_is_minimal_and_returns_zero_for_missing_keys(size):
    keys, fingerprints = np.random.default_rng(size).integers(
        -(2**63), 2**63, (2, 2 * size)
    )
    table = CountTable.of(keys[:size], fingerprints[:size], np.arange(size) + 1)
    assert table.probe(keys, fingerprints).tolist() == [
        *range(1, size + 1),
        *[0] * size,
    ]
    assert len(table.fingerprints) == 8 * size and len(table.bits) <= size / 2 + 16


@pytest.mark.parametrize("max_sent_lines", [1000, 0], ids=["index sent", "probes sent"])
def test_line_dedup_matches_reference_on_edge_cases(spark, max_sent_lines):
    shared_lines = [f"shared line {i}" for i in range(12)]
    samples = [
        "\n".join([generate_prose(seed, 30), *shared_lines[:seed], "", "Été"])
        for seed in range(12, 0, -1)
    ]
    samples += [
        " SHARED line 3\t\r\nété\n\u00a0shared line 0",
        "shared line 0",
        "alone\n" * 30,
    ]
    samples += [generate_prose(0, 400_000) + "\nshared line 1"]
    docs, texts = make_edge_case_documents(spark, samples, "n_lines")
    index = build_line_index(docs, shard_lines=4)
    assert index.n_shards > 2
    rows = collect_in_order(drop_common_lines(docs, 10, index, max_sent_lines))
    for row, expected in zip(rows, reference_dedup(texts, 10), strict=True):
        assert expected.items() <= row.items()
    assert rows[0]["n_dropped"] == 6 and rows[13]["text"] == ""


def test_index_is_reusable_across_documents_and_thresholds(spark):
    index = build_line_index(documents(spark, ["menu\nonce", "menu"]), least_docs=1)
    other_docs = documents(spark, ["Menu\nonce\nnew"])
    assert [
        drop_common_lines(other_docs, min_docs, index).first().text
        for min_docs in (1, 2)
    ] == ["new", "once\nnew"]


def test_handles_empty_input_and_no_common_lines(spark):
    assert drop_common_lines(documents(spark, [])).count() == 0
    assert drop_common_lines(documents(spark, ["a\nb"])).first().text == "a\nb"


def test_rejects_index_built_with_higher_threshold(spark):
    docs = documents(spark, ["thrice\ntwice", "thrice\ntwice", "thrice\nonce"])
    index = build_line_index(docs, least_docs=3)
    assert sorted(row.text for row in drop_common_lines(docs, 3, index).collect()) == [
        "once",
        "twice",
        "twice",
    ]
    with pytest.raises(ValueError, match="index lacks lines"):
        drop_common_lines(docs, 2, index)
