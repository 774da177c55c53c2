"""Convert raw documents to training tokens: quality filtering, deduplication, decontamination and tokenization.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages but the last return
the ``documents`` columns and drop any extra columns, regardless of name. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.decontamination import find_contamination, remove_contamination
from shelfcast.llm.line_dedup import drop_common_lines
from shelfcast.llm.near_duplicates import drop_near_duplicates
from shelfcast.llm.pieces import PieceModel, encode
from shelfcast.llm.quality import apply_quality_rules
from shelfcast.llm.tables import read_benchmark, read_documents
from shelfcast.session import build_session, materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Other nulls and duplicates are kept."""
    return apply_quality_rules(docs).filter("kept").select(_document_columns(docs))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more rows and drop documents this leaves blank. Null and empty texts are kept."""
    deduplicated_df = drop_common_lines(docs.select(_document_columns(docs)))
    return _update_char_counts(
        deduplicated_df.filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")),
        "n_dropped > 0",
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. Rows without words or an id are not clustered."""
    return drop_near_duplicates(docs.select(_document_columns(docs)))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest. Null and empty texts are kept."""
    flagged_df = find_contamination(
        docs.select(_document_columns(docs)), read_benchmark(spark, sf_dir)
    )
    return _update_char_counts(remove_contamination(flagged_df), "n_hit > 0")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its SentencePiece ``ids`` and ``n_tokens``. Null and empty texts produce no tokens."""
    return encode(docs.select(_document_columns(docs)), PieceModel.load()).drop("text")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_text),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _document_columns(docs: DataFrame) -> list[str]:
    return [name for name in docs.columns if name in DOCUMENT_COLUMNS]


def _update_char_counts(docs: DataFrame, edited_condition: str) -> DataFrame:
    """Select the ``documents`` columns, recomputing ``n_chars`` for rows that match ``edited_condition``."""
    if "n_chars" in docs.columns:
        docs = docs.withColumn(
            "n_chars",
            F.when(F.expr(edited_condition), F.length("text")).otherwise(
                F.col("n_chars")
            ),
        )
    return docs.select(_document_columns(docs))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data).write.parquet(
        arguments.output
    )
