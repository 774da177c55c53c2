"""Named queries that run each corpus operator over a full table in a data folder and report on every row.

Where the full result can be expressed in SQL, the query is followed by the DuckDB reference SQL it is tested against.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import pieces, quality
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.identifiers import IDENTIFIER_KINDS
from shelfcast.llm.language_model import ppm_scores, unigram_scores
from shelfcast.llm.line_dedup import drop_common_lines
from shelfcast.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from shelfcast.llm.pii import TERM_KIND, sanitise
from shelfcast.llm.rows import row_key, text_or_empty
from shelfcast.llm.tables import read_benchmark, read_documents, read_labels, read_pages
from shelfcast.llm.token_counts import count_tokens, length_histogram
from shelfcast.llm.toxicity import learn_lexicon, score_toxicity
from shelfcast.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

_LOWERED_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)


def toxicity(spark: SparkSession, data: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on the labels outside a 20% holdout set."""
    docs = _read_texts(spark, data)
    lexicon = learn_lexicon(docs, read_labels(spark, data).filter(~_is_holdout(5)))
    scored_df = score_toxicity(docs, lexicon)
    return scored_df.select(
        "doc_id",
        _is_holdout(5).alias("held_out"),
        "score",
        "predicted",
        "n_words",
        "weight",
    )


def decontamination(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a hash of the matching item ids."""
    return find_contamination(
        _read_texts(spark, data), read_benchmark(spark, data)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


_BARE_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERED_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

DECONTAMINATION_SQL = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_BARE_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::TEXT AS item_id, {_BARE_WORDS_SQL} AS words, least(len(words), 13) AS width FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, width, unnest([words[n + 1 : n + width] FOR n IN range(len(words) - width + 1)]) AS phrase
    FROM items WHERE width > 0
),
placed AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
onward AS (
    SELECT *, list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM placed
),
phrases AS (SELECT doc, place, ahead[1 : width] AS phrase FROM onward, (SELECT DISTINCT width FROM windows)),
hits AS (SELECT doc, item_id, unnest(range(place, place + width)) AS hit FROM phrases JOIN windows USING (phrase)),
found AS (
    SELECT doc, count(DISTINCT hit) AS hit_words, count(DISTINCT item_id) AS hit_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(hit_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN found USING (doc)
"""


def token_counts(spark: SparkSession, data: str) -> DataFrame:
    """Return a histogram of token lengths, with each length's quantile and the tokens left after truncating to it."""
    return length_histogram(
        count_tokens(_read_texts(spark, data), pieces.PieceModel.load())
    )


def url_filter(spark: SparkSession, data: str) -> DataFrame:
    """Classify each page's URL by rule, falling back to path templates learned from the rules' verdicts."""
    classified_df = classify_urls(
        read_pages(spark, data).select("page_id", "url"), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def quality_rules(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's quality metrics and failed rules. ``base_failed`` means too short or too repetitive."""
    base_rules = F.lit([quality.TOO_SHORT.name, quality.REPETITIVE.name])
    return quality.apply_quality_rules(_read_texts(spark, data)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def sentencepiece(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    model = pieces.PieceModel.load()
    round_trip = (pieces.decode("ids", model) == text_or_empty()).alias("round_trip")
    return pieces.encode(_read_texts(spark, data), model).select(
        "doc_id", "n_tokens", "ids", round_trip
    )


def lm_scoring(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's log10 probability under PPM and unigram models, both trained with 10% held out."""
    docs = _read_texts(spark, data).withColumn("row", row_key())
    is_train = ~_is_holdout(10)
    baseline_df = unigram_scores(docs, is_train).drop("doc_id").dropDuplicates(["row"])
    scored_df = (
        ppm_scores(docs, is_train)
        .join(baseline_df, "row")
        .withColumn("held_out", ~is_train)
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def pii(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's identifier counts, a hash of its identifier spans, and all redacted spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return sanitise(_read_texts(spark, data)).select(
        "doc_id",
        *(count_spans(kind.name) for kind in IDENTIFIER_KINDS),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span.kind != TERM_KIND)), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(TERM_KIND),
    )


def near_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster based on its two-word shingles."""
    return find_near_duplicates(
        _read_texts(spark, data), SimilarityConfig(shingle_words=2, percent=80)
    )


NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, list_distinct(
        [array_to_string(words[n + 1 : n + 2], ' ') FOR n IN range(greatest(len(words) - 1, least(len(words), 1)))]
    ) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWERED_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents)
),
members AS (SELECT doc, doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM docs),
links AS (
    SELECT ours.doc_id, theirs.doc_id AS other
    FROM members AS ours JOIN members AS theirs USING (shingle)
    WHERE ours.doc_id != theirs.doc_id AND 100 * least(ours.size, theirs.size) >= 80 * greatest(ours.size, theirs.size)
    GROUP BY ours.doc, ours.doc_id, ours.size, theirs.doc, theirs.doc_id, theirs.size
    HAVING 100 * count(*) >= 80 * (ours.size + theirs.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM docs
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other
),
components AS (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM docs LEFT JOIN components USING (doc_id)
"""


def line_dedup(spark: SparkSession, data: str) -> DataFrame:
    """Drop lines found in ten or more documents; return per-document line counts and a hash of the remaining text."""
    deduped_df = drop_common_lines(_read_texts(spark, data))
    return deduped_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


LINE_DEDUP_SQL = rf"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, doc_id, string_split(coalesce(text, ''), chr(10)) AS written,
        string_split({_LOWERED_TEXT_SQL}, chr(10)) AS lowered
    FROM documents
),
lines AS MATERIALIZED (
    SELECT doc, doc_id, unnest(written) AS line, generate_subscripts(written, 1) AS place,
        regexp_replace(unnest(lowered), '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM docs
),
judged AS (SELECT key, key != '' AND count(DISTINCT doc) >= 10 AS dropped FROM lines GROUP BY key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM lines JOIN judged USING (key)
GROUP BY doc, doc_id
"""


def _read_texts(spark: SparkSession, data: str) -> DataFrame:
    return read_documents(spark, data).select("doc_id", "text")


def _is_holdout(n_folds: int) -> Column:
    """Flag one in ``n_folds`` documents as holdout by a checksum of the id. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(True)
    )
