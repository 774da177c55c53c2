from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.decontamination import find_contamination, remove_contamination
from shelfcast.llm.fm_index import FMIndex, suffix_array
from tests.llm.corpora import (
    make_edge_case_documents,
    documents,
    collect_in_order,
    generate_prose,
)

SYMBOLS = st.lists(st.integers(1, 4), min_size=1, max_size=200)

BENCHMARK_ITEMS = [
    (10, generate_prose(100, 30)),
    (9, generate_prose(100, 14)),
    (9, generate_prose(100, 14)),
    (2, "Short, odd ÉCOLE item"),
    (3, None),
    (4, "?!"),
    (None, "nameless secret answer"),
    (5, "la " * 13),
]


def reference_overlap(text: str | None, items: list[tuple]) -> dict:
    def tokenize(raw_text: str | None) -> tuple[bytes, ...]:
        return tuple(
            re.findall(rb"[0-9a-z\x80-\xff]+", (raw_text or "").encode().lower())
        )

    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        for start in range(max(len(item_words) - 12, bool(item_words))):
            item_ids_by_ngram.setdefault(item_words[start : start + 13], set()).add(
                item_id
            )
    words, matched_positions, matched_ids = tokenize(text), set(), set()
    for length in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - length + 1):
            if ids := item_ids_by_ngram.get(words[start : start + length]):
                matched_positions.update(range(start, start + length))
                matched_ids |= ids
    return {
        "n_words": len(words),
        "n_hit": len(matched_positions),
        "item_ids": sorted(str(item_id) for item_id in matched_ids - {None}),
        "contaminated": bool(matched_positions)
        and 20 * len(matched_positions) >= len(words),
    }


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


@settings(deadline=None)
@given(SYMBOLS)
def test_suffix_array_sorts_suffixes(symbols):
    terminated = [*symbols, 0]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )


@settings(deadline=None)
@given(SYMBOLS, st.lists(st.integers(1, 4), min_size=1, max_size=4), st.integers(1, 20))
def test_fm_index_locates_every_occurrence(symbols, pattern, sample_interval):
    symbols = [*symbols, 4]
    index = FMIndex(np.array(symbols), sample_interval)
    (start,), (end,) = index.search(
        np.array(pattern), np.array([len(pattern)]), np.array([len(pattern)])
    )
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(start, end))) == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_overlaps_match_reference_on_edge_cases(spark, block_bytes):
    passage = BENCHMARK_ITEMS[0][1].split()
    samples = [
        f"{generate_prose(1, 40)} {'; '.join(passage).upper()}! {generate_prose(2, 40)} la la",
        " ".join(passage[:12]),
        " ".join(passage[12:]),
        "short odd ÉCOLE item, nameless-secret_answer short odd école item",
        "la " * 40,
        f"{generate_prose(3, 247)} {' '.join(passage[:13])}",
        f"{generate_prose(4, 248)} {' '.join(passage[:13])}",
        f"{generate_prose(5, 400_000)} {' '.join(passage)}",
    ]
    docs, texts = make_edge_case_documents(
        spark, samples, "n_hit", "spans", "contaminated"
    )
    rows = collect_in_order(
        find_contamination(
            docs, benchmark(spark, BENCHMARK_ITEMS), block_bytes=block_bytes
        )
    )
    for row, text in zip(rows, texts, strict=True):
        assert reference_overlap(text, BENCHMARK_ITEMS).items() <= row.items()
    assert [row["contaminated"] for row in rows[:8]] == [
        True,
        False,
        True,
        True,
        True,
        True,
        False,
        False,
    ]


def test_drops_contaminated_documents_and_removes_matched_spans_from_others(spark):
    prefix = f"😀 {generate_prose(1, 300)} ("
    suffix = f") {generate_prose(2, 300)} "
    texts = [
        f"{prefix}{BENCHMARK_ITEMS[0][1]}{suffix}short odd ÉCOLE item.",
        BENCHMARK_ITEMS[0][1],
        generate_prose(3, 60),
        None,
    ]
    cleaned_df = remove_contamination(
        find_contamination(
            documents(spark, texts), benchmark(spark, BENCHMARK_ITEMS), percent=10
        )
    )
    assert dict(cleaned_df.select("doc_id", "text").collect()) == {
        0: f"{prefix}{suffix}.",
        2: texts[2],
        3: None,
    }


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    row = find_contamination(
        documents(spark, ["some words"]), benchmark(spark, [])
    ).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)
