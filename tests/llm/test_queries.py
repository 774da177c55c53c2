"""Test the named queries against reference implementations on the shared test tables."""

from __future__ import annotations

import hashlib
import zlib

import pyarrow.parquet as pq
import pytest

from shelfcast.errors import MissingInputError
from shelfcast.llm import queries
from tests.llm.test_decontamination import reference_overlap
from tests.llm.test_language_model import reference_unigram
from tests.llm.test_line_dedup import reference_dedup
from tests.llm.test_near_duplicates import reference_duplicate_groups
from tests.llm.test_pii import reference_identifiers
from tests.llm.test_quality import reference_counts


def column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def collect_by_id(df) -> dict[int, dict]:
    return {row[0]: row.asDict() for row in df.collect()}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def is_held_out(doc_id: int, n_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % n_folds == 0


@pytest.fixture(scope="module")
def texts(medium_data):
    return column_by_id(medium_data, "documents", "text")


def test_toxicity_outperforms_all_negative_baseline_on_held_out_documents(
    spark, medium_data, texts
):
    rows = collect_by_id(queries.toxicity(spark, medium_data))
    labels = column_by_id(medium_data, "labels", "toxic")
    assert {doc_id: row["held_out"] for doc_id, row in rows.items()} == {
        doc_id: is_held_out(doc_id, 5) for doc_id in texts
    }
    held_out = [
        (rows[doc_id]["predicted"], label)
        for doc_id, label in labels.items()
        if is_held_out(doc_id, 5)
    ]
    assert sum(predicted != label for predicted, label in held_out) < 0.6 * sum(
        label for _, label in held_out
    )


def test_decontamination(spark, small_data):
    rows = collect_by_id(queries.decontamination(spark, small_data))
    items = column_by_id(small_data, "benchmark", "text")
    for doc_id, text in column_by_id(small_data, "documents", "text").items():
        expected = reference_overlap(text, list(items.items()))
        matched_ids = expected.pop("item_ids")
        expected |= {
            "doc_id": doc_id,
            "n_items": len(matched_ids),
            "items_sha256": sha256(",".join(matched_ids)),
        }
        assert rows[doc_id] == expected
    assert any(row["n_hit"] for row in rows.values())


def test_quality_rules_match_reference_counts_and_labels(spark, medium_data, texts):
    rows = collect_by_id(queries.quality_rules(spark, medium_data))
    for doc_id, text in texts.items():
        counts = reference_counts(text)
        del counts["n_lines"]
        failed = (
            counts["n_words"] < 50 or 2 * counts["n_repeat_words"] > counts["n_words"]
        )
        assert (counts | {"base_failed": failed}).items() <= rows[doc_id].items()
    labelled_rows = [
        (rows[doc_id], label)
        for doc_id, label in column_by_id(medium_data, "labels", "quality").items()
    ]
    assert sum(
        row["kept"] != label for row, label in labelled_rows if not row["base_failed"]
    ) <= 0.01 * len(labelled_rows)


def test_tokens_round_trip_and_counts_match_histogram_total(spark, small_data):
    rows = queries.sentencepiece(spark, small_data).collect()
    assert all(row.round_trip for row in rows)
    assert queries.token_counts(spark, small_data).first().total_tokens == sum(
        row.n_tokens for row in rows
    )


def test_url_filter_classifies_every_page(spark, small_data):
    rows = collect_by_id(queries.url_filter(spark, small_data))
    urls = column_by_id(small_data, "pages", "url")
    assert all(
        f"://{rows[page_id]['host']}{rows[page_id]['path']}" in url
        for page_id, url in urls.items()
    )
    assert {row["verdict"] for row in rows.values()} == {"allow", "block"}


def test_lm_scoring(spark, medium_data, texts):
    rows = collect_by_id(queries.lm_scoring(spark, medium_data))
    train_texts = [
        text for doc_id, text in texts.items() if not is_held_out(doc_id, 10)
    ]
    for doc_id, expected in zip(
        texts, reference_unigram(list(texts.values()), train_texts)
    ):
        assert {name: rows[doc_id][name] for name in expected} == pytest.approx(
            expected, rel=1e-9
        )
        assert (
            rows[doc_id]["held_out"] == is_held_out(doc_id, 10)
            and rows[doc_id]["score"] < 0
        )


def test_pii(spark, medium_data, texts):
    rows = collect_by_id(queries.pii(spark, medium_data))
    for doc_id, text in texts.items():
        spans = reference_identifiers(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert rows[doc_id]["base_sha256"] == sha256(serialized_spans) and rows[doc_id][
            "spans"
        ].startswith(serialized_spans)
        for kind in ("email", "ip", "card", "phone"):
            assert rows[doc_id][f"n_{kind}"] == sum(span[0] == kind for span in spans)


def test_near_duplicates(spark, medium_data, texts):
    assert set(
        map(tuple, queries.near_duplicates(spark, medium_data).collect())
    ) == reference_duplicate_groups(texts, 2)


def test_line_dedup(spark, medium_data, texts):
    rows = collect_by_id(queries.line_dedup(spark, medium_data))
    for doc_id, expected in zip(texts, reference_dedup(list(texts.values()), 10)):
        digest = sha256(expected.pop("text") or "")
        assert rows[doc_id] == expected | {"doc_id": doc_id, "kept_sha256": digest}


def test_missing_table_raises_error(spark, tmp_path):
    with pytest.raises(MissingInputError):
        queries.quality_rules(spark, str(tmp_path))
