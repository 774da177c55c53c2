from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.language_model import ppm_scores, unigram_scores
from tests.llm.corpora import (
    make_edge_case_documents,
    documents,
    collect_in_order,
    generate_prose,
)


class ReferencePpm:
    """Byte-by-byte reference implementation of prediction by partial matching (PPM)."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, byte in self.events(text):
                for start in range(order + 1):
                    self.followers[context[start:]][byte] += 1

    def events(self, text: str | None) -> list[tuple[bytes, int]]:
        padded = (
            b"\xff" * self.order
            + b" ".join((text or "").encode().lower().split())
            + b"\xff"
        )
        return [
            (padded[i - self.order : i], padded[i])
            for i in range(self.order, len(padded))
        ]

    def probability(self, context: bytes, byte: int) -> float:
        excluded, escape_prob = set(), 1.0
        for start in range(self.order + 1):
            counts = {
                symbol: n
                for symbol, n in self.followers[context[start:]].items()
                if symbol not in excluded
            }
            if byte in counts:
                return escape_prob * (counts[byte] - 0.5) / sum(counts.values())
            if counts:
                escape_prob *= 0.5 * len(counts) / sum(counts.values())
                excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        return sum(
            n * math.log10(self.probability(*event))
            for event, n in Counter(self.events(text)).items()
        )


def reference_unigram(
    texts: list[str | None], train_texts: list[str | None]
) -> list[dict]:
    def tokenize(text: str | None) -> list:
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()
    return [
        {
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": total,
            "base_score": sum(
                math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
                for token in tokens
            ),
        }
        for tokens in map(tokenize, texts)
    ]


def test_reference_ppm_probabilities_sum_to_one():
    model = ReferencePpm(["abracadabra", "cadabra arc"], 2)
    for context in (b"ab", b"ca", b"za", b"zz"):
        assert sum(
            model.probability(context, byte) for byte in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "max_sent_keys"), [(0, 1000), (2, 0), (5, 200)])
def test_ppm_scores_match_reference_on_edge_cases(spark, order, max_sent_keys):
    samples = [
        *(generate_prose(seed, 60) for seed in range(9)),
        generate_prose(9, 20_000),
    ]
    docs, texts = make_edge_case_documents(spark, samples, "score", "n_bytes")
    rows = collect_in_order(ppm_scores(docs, F.col("n") % 2 == 0, order, max_sent_keys))
    model = ReferencePpm(texts[::2], order)
    assert [row["score"] for row in rows] == pytest.approx(
        list(map(model.score, texts)), rel=1e-9
    )
    assert [row["n_bytes"] for row in rows] == [
        len(model.events(text)) for text in texts
    ]


def test_held_out_prose_has_fewer_bits_per_byte_than_reversed_text(spark):
    docs = documents(
        spark,
        [
            generate_prose(0, 100),
            generate_prose(0, 100)[::-1],
            *(generate_prose(seed, 200) for seed in range(1, 20)),
        ],
    )
    original_row, reversed_row = (
        ppm_scores(docs, F.col("doc_id") > 1).orderBy("doc_id").take(2)
    )
    assert 1.5 * original_row.bits_per_byte < reversed_row.bits_per_byte


def test_unigram_scores_match_reference_on_edge_cases(spark):
    docs, texts = make_edge_case_documents(
        spark,
        [generate_prose(1, 300), generate_prose(2, 300), generate_prose(3, 50_000)],
        "n_tokens",
        "base_score",
    )
    rows = collect_in_order(unigram_scores(docs, F.col("n") % 2 == 0, max_sent_keys=20))
    for row, expected in zip(rows, reference_unigram(texts, texts[::2]), strict=True):
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, rel=1e-9
        )


def test_handles_empty_training_set_and_empty_input(spark):
    null_predicate = F.lit(None).cast("boolean")
    assert ppm_scores(
        documents(spark, ["abc"]), null_predicate, order=1
    ).first().bits_per_byte == pytest.approx(8)
    empty_df = documents(spark, [])
    assert (
        ppm_scores(empty_df, F.lit(True), order=1).count()
        == unigram_scores(empty_df, F.lit(True)).count()
        == 0
    )
