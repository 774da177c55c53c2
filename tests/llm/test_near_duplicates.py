from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components
from shelfcast.llm.hyperminhash import estimate_similarity, sketch
from shelfcast.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpora import (
    make_edge_case_documents,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def reference_shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_connected_components(edges) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for a, b in edges:
        if a not in components.get(b, ()):
            merged = components.get(a, {a}) | components.get(b, {b})
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(texts: dict[int, str | None], width: int) -> set[tuple]:
    shingles = {
        doc_id: reference_shingles(text, width) for doc_id, text in texts.items()
    }
    size_ordered_pairs = combinations(
        sorted(shingles, key=lambda doc_id: len(shingles[doc_id])), 2
    )
    candidates = (
        (a, b)
        for a, b in size_ordered_pairs
        if 5 * len(shingles[a]) >= 4 * len(shingles[b]) > 0
    )
    roots = reference_connected_components(
        (a, b)
        for a, b in candidates
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    )
    return {
        (
            doc_id,
            len(doc_shingles),
            roots.get(doc_id, doc_id),
            roots.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, doc_shingles in shingles.items()
    }


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(("width", "small_bucket"), [(2, 8), (2, 0), (5, 1000)])
def test_duplicate_groups_match_all_pairs_reference(spark, width, small_bucket):
    rng = random.Random(width)
    texts = [
        apply_random_edits(generate_prose(1, 50 * width), rng.randint(2, 7), rng)
        for _ in range(120)
    ]
    texts += [
        f"{generate_prose(2, 40)} {generate_prose(seed, rng.randint(1, 14))}"
        for seed in range(100, 200)
    ]
    edit_chain = [generate_prose(3, 50 * width)]
    for _ in range(60):
        edit_chain.append(apply_random_edits(edit_chain[-1], rng.randint(4, 6), rng))
    texts += [*edit_chain, *["same short", "SAME\tshort"] * 20]
    rng.shuffle(texts)
    groups_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(width), small_bucket
    )
    assert set(map(tuple, groups_df.collect())) == reference_duplicate_groups(
        dict(enumerate(texts)), width
    )


def test_handles_edge_cases_and_pairs_at_similarity_threshold(spark):
    long_text = generate_prose(4, 200_000)
    samples = [
        "a b c d e",
        "a b c d e f",
        "p q r s",
        "p q r s t",
        long_text,
        f"{long_text} more",
        long_text[: len(long_text) // 2],
    ]
    docs, texts = make_edge_case_documents(spark, samples, "kept", "component_id")
    rows = list(map(tuple, find_near_duplicates(docs, SimilarityConfig(2)).collect()))
    assert len(rows) == len(texts)
    assert set(rows) == reference_duplicate_groups(dict(enumerate(texts[:-2])), 2) | {
        (None, 4, None, True)
    }
    assert {row[0] for row in rows if not row[3]} == {1, 5}


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_prose(5, 100)
    other_text = generate_prose(6, 100)
    ids = [7, 3, 3, None, 8, 9, 9, 10]
    docs = with_conflicting_columns(
        documents(
            spark,
            [text, f"{text} x", f"{text} x", text, None, other_text, "z", other_text],
            ids,
        )
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted((row.doc_id or 0, row.text) for row in deduped_df.collect()) == [
        (0, text),
        (3, f"{text} x"),
        (8, None),
        (9, other_text),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_sketches_estimate_jaccard_similarity(spark):
    def make_range_text(start: int, size: int) -> str:
        return " ".join(map(str, range(start, start + size)))

    cases = [
        (size, int(size * shift))
        for size in (20, 300, 50_000)
        for shift in (0, 0.1, 0.5, 1)
    ]
    pairs = [
        {
            "a": make_range_text(0, n),
            "b": make_range_text(shift, n),
            "exact": (n - shift) / (n + shift),
        }
        for n, shift in cases
    ]
    sketches_df = spark.createDataFrame(pa.Table.from_pylist(pairs)).withColumns(
        {name: sketch(name, 1) for name in "ab"}
    )
    for exact, estimate in sketches_df.select(
        "exact", estimate_similarity(F.col("a"), F.col("b"))
    ).collect():
        assert estimate.jaccard == pytest.approx(
            exact, abs=0.1 if 0 < exact < 1 else 0.005
        )


def test_connected_components_handles_long_chains_and_hubs_across_partitions(spark):
    nodes = random.Random(1).sample(range(-500, 500), 600)
    edges = [
        *zip(nodes[:299], nodes[1:300]),
        *((999, node) for node in nodes[300:500]),
        (700, 700),
        (801, 800),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    edges_df = session.createDataFrame(pa.table(list(zip(*edges)), names=["a", "b"]))
    expected = {
        node: root
        for node, root in reference_connected_components(edges).items()
        if node != root
    }
    assert sorted(map(tuple, connected_components(edges_df).collect())) == sorted(
        expected.items()
    )
