"""The insults and their obfuscated variants in this module are synthetic test data."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from shelfcast.llm.folding import fold_text
from shelfcast.llm.toxicity import PADDING_WORDS, Lexicon, learn_lexicon, score_toxicity
from tests.llm.corpora import (
    make_edge_case_documents,
    documents,
    collect_in_order,
    generate_prose,
    with_conflicting_columns,
)

LEXICON = Lexicon(
    {"idiot": 1.0, "idio*": 0.25, "loser": 1.0, "trash": 0.5, "shut up": 0.75},
    ["trash can"],
)


def labels(spark, doc_ids, toxic):
    return spark.createDataFrame(
        pa.table(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "toxic": pa.array(toxic, pa.int32()),
            }
        )
    )


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("1D10T!!", "idiot"),
        ("іdіоt, ＩＤＩＯＴ; 𝐢𝐝𝐢𝐨𝐭", "idiot idiot idiot"),
        ("íd\u200biöt id!ot !idiot", "idiot idiot idiot"),
        ("tr@$h $cum trash$$$", "trash scum trash"),
        ("room 455, $15!", "room 455 15"),
        ("", ""),
    ],
)
def test_fold_text_normalizes_obfuscated_text(text, folded):
    assert fold_text(text) == folded


def test_sums_weights_of_whole_word_matches_excluding_exceptions(spark):
    expected_weights = {
        "You 1d10t, shut\nUP, 1oser": 2.75,
        "idiot idiot idiotic": 2.25,
        "the trash can is full of trash": 0.5,
        "closer trashed antiidiot shut upstairs": 0.0,
        generate_prose(1, 300_000) + " loser": 1.0,
    }
    docs_df, texts = make_edge_case_documents(
        spark, list(expected_weights), "score", "weight", "predicted"
    )
    rows = collect_in_order(score_toxicity(docs_df, LEXICON))
    assert [row["weight"] for row in rows] == [
        expected_weights.get(text, 0.0) for text in texts
    ]
    assert [row["predicted"] for row in rows[:7]] == [1, 1, 1, 0, 0, 0, 0]
    assert all(
        0 <= row["score"] < 1 and (row["score"] > 0) == (row["weight"] > 0)
        for row in rows
    )


def test_toxicity_threshold_is_inclusive(spark):
    lexicon = Lexicon({"loser": 1.0}, threshold=1 / (PADDING_WORDS + 2))
    rows = (
        score_toxicity(documents(spark, ["a loser", "a sore loser"]), lexicon)
        .orderBy("doc_id")
        .collect()
    )
    assert rows[0].score == 0.5 and [row.predicted for row in rows] == [1, 0]


def test_learned_lexicon_classifies_holdout_despite_near_duplicates_and_noisy_labels(
    spark,
):
    rng = random.Random(1)
    insults = ["zorg", "blarx", "quonk"]
    texts = [
        generate_prose(seed, 80)
        + " ".join(["", *rng.choices(insults, k=3 * (seed % 5 == 0))])
        for seed in range(300)
    ]
    near_duplicates = [f"{texts[0]} rarity here {i}" for i in range(30)]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, *near_duplicates, None])
    )
    train_ids = [*range(200), *range(300, 331)]
    labels_df = labels(
        spark,
        [*train_ids, 0, None, 250],
        [*(int(doc_id % 5 == 0 or doc_id >= 300) for doc_id in train_ids), 0, 1, None],
    )
    lexicon = learn_lexicon(docs_df, labels_df)
    assert (
        set(insults) <= lexicon.weights.keys()
        and lexicon.weights.get("rarity", 0) < 0.1
    )
    holdout_rows = score_toxicity(
        docs_df.filter("doc_id BETWEEN 200 AND 299"), lexicon
    ).collect()
    assert {row.doc_id for row in holdout_rows if row.predicted} == set(
        range(200, 300, 5)
    )


def test_handles_empty_labels_and_empty_input(spark):
    docs_df = documents(spark, ["loser"])
    lexicon = learn_lexicon(docs_df, labels(spark, [], []), exceptions=())
    assert score_toxicity(docs_df, lexicon).first().score == 0
    assert score_toxicity(documents(spark, []), LEXICON).count() == 0
