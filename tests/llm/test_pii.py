"""Tests for PII redaction. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.pii import RedactionPolicy, sanitise, term_disclosures
from tests.llm.corpora import (
    make_edge_case_documents,
    documents,
    collect_in_order,
    uses_python_udf,
)

CARD = "4111 1111 1111 1111"


def reference_identifiers(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card(value: str) -> bool:
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    matches = (
        (kind, is_valid, match)
        for kind, pattern, is_valid in detectors
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, is_valid, match in matches if is_valid(match[0])
    ]


def get_identifier_spans(row: dict) -> list[tuple[str, int, int]]:
    return [
        (span["kind"], span["start"], span["end"])
        for span in row["spans"]
        if span["kind"] != "term"
    ]


def test_identifiers_match_reference_on_edge_cases(spark):
    parts = [
        *"a_@.-+( )\n😀é",
        "x@y.z",
        "1.2.3.4",
        "256",
        "007",
        "+1 555",
        "12345",
        CARD,
        CARD.replace(" ", "-"),
    ]
    rng = random.Random(1)
    samples = ["".join(rng.choices(parts, k=40)) for _ in range(150)]
    samples += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "99999999999.1.1.1 0000000000001.1.1.1",
        f"{CARD} 1",
    ]
    samples += [" ".join(f"é{i}@host.test" for i in range(20_000))]
    docs, texts = make_edge_case_documents(spark, samples, "spans", "sanitised")
    result = sanitise(docs)
    assert not uses_python_udf(result)
    for row, text in zip(collect_in_order(result), texts, strict=True):
        assert get_identifier_spans(row) == reference_identifiers(text)
        assert all(
            text[span["start"] : span["end"]] == span["value"] for span in row["spans"]
        )
        assert (
            row["sanitised"] == text
            if not row["spans"]
            else "@host.test" not in row["sanitised"]
        )


def test_long_repetitive_input_does_not_hang_or_overflow_stack(spark):
    texts = [
        "a" * 500_000 + " @ ",
        "1" * 500_000 + ".1",
        "x@y" + ".z" * 100_000,
        f"call +1.2.3.45678 or {CARD}.",
    ]
    rows = (
        sanitise(documents(spark, [*texts, "call or write"]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.sanitised for row in rows] == [
        *texts[:2],
        "[EMAIL]",
        "call [PHONE] or [CARD].",
        "call or write",
    ]


@pytest.fixture(scope="module")
def letters(spark):
    texts = [
        f"Dear {name} of Elmstead, write to ann@mail.test, no {n}"
        for n, name in enumerate(["Ann", "ANN", "ann"])
    ]
    texts += ["Dear sir, write of Elmstead to us, no mail test"]
    texts += ["Bob is bob@mail.test"] * 3
    return documents(
        spark, [*texts, *(f"filler {i} is for us" for i in range(10, 103))]
    )


def test_redacts_terms_strongly_associated_with_an_entity(letters):
    rows = sanitise(letters).orderBy("doc_id").collect()
    assert rows[1].sanitised == "_ _ _ _, _ _ [EMAIL], _ _".replace("_", "[REDACTED]")
    assert [span.kind for span in rows[1].spans] == ["email", *["term"] * 8]
    assert rows[4].sanitised == "[REDACTED] is [EMAIL]"
    assert all(row.sanitised == row.text for row in (rows[3], *rows[7:]))


def test_single_mention_without_identifier_does_not_disable_redaction(spark):
    texts = [f"{verb} Quillon at q@mail.test" for verb in ("ask", "see", "try")] + [
        "ask Quillon"
    ]
    docs = documents(spark, [*texts, *["ask see try at"] * 96])
    masked = [f"{verb} [REDACTED] at [EMAIL]" for verb in ("ask", "see", "try")]

    def take_first_texts(df) -> list[str]:
        return [row.sanitised for row in df.orderBy("doc_id").take(5)]

    assert take_first_texts(sanitise(docs)) == [
        *masked,
        "ask Quillon",
        "ask see try at",
    ]
    assert take_first_texts(sanitise(docs, RedactionPolicy(everywhere=True))) == [
        *masked,
        "ask [REDACTED]",
        "ask see try at",
    ]


def test_redacts_terms_cooccurring_with_rare_identifiers(spark):
    expected = {
        "ask Quillon at q@mail.test": "ask [REDACTED] at [EMAIL]",
        "ask Marwick at 10.1.2.3": "ask [REDACTED] at [IP]",
        "ask at 10.1.2.3": "ask at [IP]",
        "ask Tessaly at +1 555 010 0000": "ask [REDACTED] at [PHONE]",
        "ask Tessaly": "ask Tessaly",
        "ask at home": "ask at home",
    }
    docs = documents(
        spark,
        [*expected, *["ask Tessaly at +1 555 010 0000"] * 20, *["ask at home"] * 100],
    )
    assert set(sanitise(docs).select("text", "sanitised").collect()) == set(
        expected.items()
    )


def test_disclosure_is_mutual_information_over_information_content(letters):
    disclosure = (
        term_disclosures(letters)
        .filter(F.col("term") == F.xxhash64(F.lit("elmstead")))
        .first()
        .disclosure
    )
    assert disclosure == pytest.approx(math.log(0.03 / (0.03 * 0.04)) / -math.log(0.03))


def test_stricter_policy_generalises_to_first_safe_hypernym_across_documents(letters):
    hypernyms = {
        "Elmstead": "Eastshire",
        "Eastshire": "somewhere",
        "filler": "somewhere",
    }
    policy = RedactionPolicy(max_disclosure=0.9, protected=["Sir"], broader=hypernyms)
    rows = sanitise(letters, policy).orderBy("doc_id").collect()
    replacements = {span.value: span.replacement for span in rows[3].spans}
    assert (
        replacements.items() >= {"Elmstead": "somewhere", "sir": "[REDACTED]"}.items()
        and "us" not in replacements
    )
    assert rows[7].sanitised == rows[7].text


def test_rejects_cyclic_generalisation_hierarchy():
    with pytest.raises(ValueError, match="broader than itself"):
        RedactionPolicy(broader={"town": "county", "county": "Town"}).generalisations()


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).count() == 0
