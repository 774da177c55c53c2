from __future__ import annotations

import pytest

import corpus_pipeline
from shelfcast.llm.pieces import PieceModel, decode
from tests.llm.corpora import make_edge_case_documents, documents, generate_prose

PASSAGE = generate_prose(900, 20)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, [PASSAGE]).selectExpr("doc_id AS item_id", "text").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return data_dir


def test_tokenized_output_reflects_every_stage(spark, data):
    clean_texts = [generate_prose(seed, 200) for seed in range(10)]
    long_text = generate_prose(20, 1000)
    texts = [
        *(f"{text}\nAll rights reserved." for text in clean_texts),
        "too short",
        clean_texts[0].replace("\n", " ") + " with one more word",
        f"{generate_prose(21, 100)} {PASSAGE}",
        f"{long_text} {PASSAGE}",
        *[generate_prose(22, 100)] * 10,
    ]
    documents(spark, texts).write.parquet(f"{data}/documents.parquet")
    tokens_df = corpus_pipeline.run(spark, data)
    assert tokens_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "ids",
        "n_tokens",
    ]
    rows = tokens_df.withColumn("text", decode("ids", PieceModel.load())).collect()
    assert {row.doc_id: row.text for row in rows} == dict(enumerate(clean_texts)) | {
        13: f"{long_text} "
    }
    assert all(row.n_chars == len(row.text) for row in rows)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, data, name, stage):
    docs, texts = make_edge_case_documents(
        spark,
        [generate_prose(1, 100), generate_prose(2, 50_000)],
        "kept",
        "n_hit",
        "n_dropped",
        "ids",
    )
    result = stage(spark, docs, data)
    assert len(result.collect()) == {
        "quality_rules": 4,
        "near_dedup": len(texts) - 1,
    }.get(name, len(texts))
    if name != "sentencepiece":
        assert result.dtypes == documents(spark, []).dtypes
    assert stage(spark, docs.limit(0), data).count() == 0
