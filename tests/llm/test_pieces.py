from __future__ import annotations

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfcast.errors import MissingInputError
from shelfcast.llm.piece_paths import PieceSegmenter
from shelfcast.llm.pieces import (
    DEFAULT_MODEL,
    SHORT_WORD_CHARS,
    PieceModel,
    decode,
    encode,
)
from shelfcast.llm.token_counts import (
    count_tokens,
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.corpora import (
    make_edge_case_documents,
    documents,
    collect_in_order,
    generate_prose,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def test_token_ids_match_sentencepiece_and_round_trip(spark, model, library):
    rng = random.Random(1)
    pieces = [piece.replace("▁", " ") for piece in model.ids]
    samples = ["".join(rng.choices(pieces, k=300)) for _ in range(60)]
    samples += [f"a{' ' * width}b{'=' * width}{'-' * width} " for width in range(1, 70)]
    samples += ["\U000f0000 \U000f0000x", generate_prose(1, 100_000), "ab" * 100_000]
    docs, texts = make_edge_case_documents(spark, samples, "ids", "n_tokens")
    rows = collect_in_order(
        encode(docs, model).withColumn("decoded", decode("ids", model))
    )
    for row, text in zip(rows, texts, strict=True):
        assert row["ids"] == library.encode(text or "")
        assert (row["n_tokens"], row["decoded"]) == (len(row["ids"]), text or "")


@pytest.mark.parametrize(
    "is_bpe", [True, False], ids=["merge priorities", "summed scores"]
)
def test_batch_and_single_word_segmentation_match(model, is_bpe):
    rng = random.Random(3)
    segmenter = PieceSegmenter(model.ids, model.scores, is_bpe)
    words = [
        "".join(rng.choices("etaoin=-é", k=size))
        for size in range(1, 2 * SHORT_WORD_CHARS)
    ]
    assert segmenter.of_words(words).to_pylist() == list(
        map(segmenter.of_long_word, words)
    )


def test_encodes_batches_without_short_words(spark, model, library):
    for texts in ([None, ""], ["x" * 2 * SHORT_WORD_CHARS]):
        rows = encode(documents(spark, texts), model).orderBy("doc_id").collect()
        assert [row.ids for row in rows] == [
            library.encode(text or "") for text in texts
        ]


def test_decode_handles_special_invalid_and_null_ids(spark, model, library):
    word_ids = library.encode("word")
    cases = [
        [1, *word_ids, 2],
        [*word_ids, 0, None, -1, 10**6],
        [*word_ids, library.piece_to_id("<0xFF>")],
        [],
        None,
    ]
    decoded_df = spark.createDataFrame(
        [(ids,) for ids in cases], "ids array<int>"
    ).select(decode("ids", model).alias("t"))
    assert [row.t for row in decoded_df.collect()] == [
        "word",
        "word" + " ⁇ " * 4,
        "word\ufffd",
        "",
        None,
    ]


def test_unigram_model_selects_most_likely_segmentation(spark):
    scores = {
        "a": -2.1,
        "b": -2.3,
        "c": -2.9,
        "ab": -3.2,
        "bc": -2.4,
        "abc": -6.5,
        "ca": -5.5,
        "aa": -3.3,
    }
    ids = {piece: token_id for token_id, piece in enumerate(scores, 1)}
    unigram = PieceModel(
        ids,
        [0.0, *scores.values()],
        [b"?", *map(str.encode, scores)],
        [],
        0,
        False,
        str,
    )

    def get_best_score(text: str) -> float:
        return max(
            (
                scores[piece] + get_best_score(text[len(piece) :])
                for piece in scores
                if text.startswith(piece)
            ),
            default=0.0,
        )

    rng = random.Random(2)
    texts = ["".join(rng.choices("abc", k=9)) for _ in range(40)]
    encoded_df = encode(documents(spark, [*texts, "aXYb", "aaa"]), unigram).withColumn(
        "back", decode("ids", unigram)
    )
    *rows, unknown_row, tied_row = encoded_df.orderBy("doc_id").collect()
    assert [
        sum(unigram.scores[token_id] for token_id in row.ids) for row in rows
    ] == pytest.approx(list(map(get_best_score, texts)))
    assert [row.back for row in rows] == texts
    assert unknown_row.ids == [ids["a"], 0, ids["b"]] and tied_row.ids == [
        ids["a"],
        ids["aa"],
    ]


def test_missing_model_raises_error(tmp_path):
    with pytest.raises(MissingInputError):
        PieceModel.load(str(tmp_path / "absent.model"))


def test_histogram_matches_sentencepiece_token_counts_on_edge_cases(
    spark, model, library
):
    docs, texts = make_edge_case_documents(
        spark,
        [generate_prose(1, 30), generate_prose(2, 50_000)],
        "n_tokens",
        "n_docs",
        "block",
    )
    lengths = [len(library.encode(text or "")) for text in texts]
    rows = length_histogram(count_tokens(docs, model)).collect()
    assert {row.n_tokens: row.n_docs for row in rows} == Counter(lengths)
    for row in rows:
        assert (row.total_docs, row.total_tokens) == (len(lengths), sum(lengths))
        assert row.truncated_tokens == sum(
            min(length, row.n_tokens) for length in lengths
        )
        assert row.quantile == sum(length <= row.n_tokens for length in lengths) / len(
            lengths
        )


def test_histogram_supports_arbitrary_truncation_limits_and_quantiles(spark):
    lengths = [0, 3, 3, 3, 8, 32_767, 32_768, 32_768, 200_000, 1_000_000]
    counts_df = spark.range(1).select(
        F.explode(F.lit([None, *lengths[1:]])).alias("n_tokens")
    )
    histogram = length_histogram(counts_df)
    limits = [0, 1, 3, 5, 32_767, 32_768, 100_000, 1_000_000, 2_000_000]
    retained_totals = [
        sum(min(length, limit) for length in lengths) for limit in limits
    ]
    assert sorted(map(tuple, truncated_totals(histogram, limits).collect())) == [
        (
            limit,
            sum(length > limit for length in lengths),
            n_retained,
            sum(lengths) - n_retained,
        )
        for limit, n_retained in zip(limits, retained_totals)
    ]
    percentiles = [0, 10, 30, 45, 50, 70, 99, 100]
    assert dict(
        length_quantiles(
            histogram, [percentile / 100 for percentile in percentiles]
        ).collect()
    ) == {
        percentile / 100: lengths[max(math.ceil(percentile / 10), 1) - 1]
        for percentile in percentiles
    }


def test_empty_input_returns_no_rows(spark, model):
    empty_df = documents(spark, [])
    assert (
        encode(empty_df, model).count()
        == length_histogram(count_tokens(empty_df, model)).count()
        == 0
    )
