from __future__ import annotations

import re
from collections import Counter

from shelfcast.llm.quality import QualityRule, apply_quality_rules
from tests.llm.corpora import (
    make_edge_case_documents,
    documents,
    collect_in_order,
    generate_prose,
    uses_python_udf,
)


def reference_counts(text: str | None) -> dict[str, int]:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
    }


def test_counts_match_reference_on_edge_cases(spark):
    samples = [
        generate_prose(1, 80),
        "a a a",
        "a a a a",
        "x y z 1 x y z\x01 x y z",
        "a\na\n \n \nb#\na",
        generate_prose(2, 150_000),
    ]
    docs, texts = make_edge_case_documents(spark, samples, "kept", "n_words")
    for row, text in zip(
        collect_in_order(apply_quality_rules(docs)), texts, strict=True
    ):
        assert reference_counts(text).items() <= row.items()
        assert row["kept"] == (row["n_words"] >= 50)


def test_each_rule_rejects_text_that_violates_it(spark):
    valid_text = generate_prose(3, 100)
    words = generate_prose(3, 100).split()
    invalid_text_by_rule = {
        "too_short": generate_prose(3, 49),
        "repetitive": " ".join(words[:40] * 3),
        "word_length": " ".join(word * 4 if len(word) > 3 else word for word in words),
        "symbols": valid_text + " #" * 2 + " ####$$$$%%%%",
        "capitals": " ".join(word.upper() if len(word) > 3 else word for word in words),
        "stop_words": " ".join(word for word in words if len(word) > 3),
        "duplicate_lines": valid_text + "\nmenu" * 8,
        "bullet_lines": "- " + valid_text.replace("\n", "\n- "),
        "ellipsis_lines": valid_text.replace("\n", "...\n"),
    }
    rows = (
        apply_quality_rules(
            documents(spark, [valid_text, *invalid_text_by_rule.values()])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.failed_rules for row in rows] == [
        [],
        *([name] for name in invalid_text_by_rule),
    ]
    assert [row.kept for row in rows] == [True] + [False] * len(invalid_text_by_rule)


def test_ratio_bounds_are_inclusive(spark):
    rules = [QualityRule("symbols", "n_symbols", "n_words", least=0.25, most=0.5)]
    result = apply_quality_rules(
        documents(spark, ["a b c d#", "a b#", "a# b#", "a b c d e#", None]), rules
    )
    assert [row.kept for row in result.orderBy("doc_id").collect()] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_filter_splits_text_once_without_python_udf_or_shuffle(spark, small_data):
    filtered_df = apply_quality_rules(
        spark.read.parquet(f"{small_data}/documents.parquet")
    ).filter("kept")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("regexp_extract_all(coalesce") == 3
        and "Exchange" not in plan
        and not uses_python_udf(filtered_df)
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).count() == 0
