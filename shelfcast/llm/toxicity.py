"""Toxicity scoring with a weighted lexicon, either supplied or learned from labelled documents.

Text is normalized so that obfuscated spellings match, then scanned once by an Aho-Corasick automaton of all terms and
exception phrases. The weights of the terms matched outside exceptions are summed and divided by the text length.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.chunks import decoded, per_text
from shelfcast.llm.folding import fold_text
from shelfcast.llm.rows import add_struct_fields
from shelfcast.session import materialize

# Allowlist of harmless English phrases containing a word that is an insult in other contexts.
EXCEPTIONS = (
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
)

# Smoothing added to every word count, so that one borderline word does not flag a short text as toxic.
PADDING_WORDS = 50

MAX_EXAMPLES = 200_000
MAX_TERMS = 50_000
MAX_TERM_CHARS = 64
STEM_CHARS = 4

# Training priors: the fraction of terms that are abusive, and how much more frequent they are in toxic text.
ABUSIVE_FRACTION = 0.001
ABUSIVE_LIFT = 100
MIN_WEIGHT = 0.05

_MATCHES_TYPE = pa.struct(
    {"n_words": pa.int64(), "weight": pa.float64(), "terms": pa.list_(pa.string())}
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. A trailing ``*`` marks a stem, which matches as a word prefix.

    ``threshold`` is the weight per word at which a text scores 0.5.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    threshold: float = 0.005

    def __post_init__(self):
        if self.threshold <= 0 or any(weight <= 0 for weight in self.weights.values()):
            raise ValueError(
                "the weights and the threshold of a lexicon must be positive"
            )


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``n_words``, the distinct matched ``terms``, their total ``weight``, ``score`` (0 to 1) and ``predicted``.

    If several terms start at the same word, only the highest weight counts. Matches inside an exception phrase are
    ignored. ``predicted`` is 1 for scores of at least 0.5. Null or empty text scores 0. Each row is scored on its text
    alone. Existing columns with the output names are replaced, and empty input gives an empty result.
    """
    score = _weight_density() / (_weight_density() + lexicon.threshold)
    matched_df = add_struct_fields(docs, _match_lexicon(lexicon))
    return matched_df.withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = EXCEPTIONS,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Learn up to ``max_terms`` words and stems, and the threshold, from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Training uses a deterministic sample of at most ``max_examples`` labelled documents. A term's weight is the
    posterior probability that it is abusive. Label rows with nulls are ignored, and a document with several labels is
    toxic if any of them is. The lexicon is empty unless both classes have examples.
    """
    grouped_labels = (
        labels.select("doc_id", F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
    )
    sample_df = (
        grouped_labels.agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(
        F.broadcast(materialize(sample_df, "toxicity-labels")), "doc_id"
    )
    lexicon = Lexicon(
        _term_weights(materialize(_term_counts(examples), "term-counts"), max_terms),
        exceptions,
    )
    if not lexicon.weights:
        return lexicon
    return replace(
        lexicon,
        threshold=_best_threshold(add_struct_fields(examples, _match_lexicon(lexicon)))
        or lexicon.threshold,
    )


def _weight_density() -> Column:
    return F.col("weight") / (F.col("n_words") + PADDING_WORDS)


def _match_lexicon(lexicon: Lexicon) -> Column:
    automaton = _build_automaton(lexicon)

    def match_text(text: bytes) -> dict:
        normalized = fold_text(decoded(text))
        matches = list(automaton.iter(f" {normalized} ")) if len(automaton) else []
        excluded = {
            pos
            for end, (length, _, term) in matches
            if term is None
            for pos in range(end - length, end - 1)
        }
        hits = sorted(
            (weight, end - length, term)
            for end, (length, weight, term) in matches
            if term is not None
        )
        best_hits = {
            start: (weight, term)
            for weight, start, term in hits
            if start not in excluded
        }.values()
        return {
            "n_words": normalized.count(" ") + bool(normalized),
            "weight": math.fsum(weight for weight, _ in best_hits),
            "terms": sorted({term for _, term in best_hits}),
        }

    def lexicon_matches(texts: list[bytes]) -> list[dict]:
        return list(map(match_text, texts))

    return per_text(lexicon_matches, _MATCHES_TYPE, "text")


def _build_automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """Build the automaton, padding patterns with spaces to match whole words. Exception entries have no term."""
    terms = [
        (term, weight, term)
        for term, weight in sorted(
            lexicon.weights.items(), key=lambda entry: entry[::-1]
        )
    ]
    automaton = ahocorasick.Automaton()
    for phrase, weight, term in [
        *terms,
        *((phrase, 0.0, None) for phrase in lexicon.exceptions),
    ]:
        if normalized := fold_text(phrase):
            pattern = f" {normalized}" if phrase.endswith("*") else f" {normalized} "
            # Normalization maps "1" to "i" even where it stood for "l", so add that spelling too.
            for spelling in (
                (pattern.replace("l", "i"), pattern)
                if len(normalized) > STEM_CHARS
                else (pattern,)
            ):
                automaton.add_word(spelling, (len(pattern), weight, term))
    automaton.make_automaton()
    return automaton


def _term_counts(examples: DataFrame) -> DataFrame:
    """For each word and stem, count its occurrences in clean text and its distinct contexts in toxic text.

    Counting distinct contexts stops duplicates of one toxic document from making all its rare words look abusive.
    """

    def normalize(texts: list[bytes]) -> list[str]:
        return [fold_text(decoded(text)) for text in texts]

    words = F.col("words")
    pos = F.col("at")
    word = F.col("word")
    df = add_struct_fields(
        examples,
        F.struct(F.split(per_text(normalize, pa.string(), "text"), " ").alias("words")),
    )
    tokens_df = df.select("toxic", words, F.posexplode(words).alias("at", "word"))
    context_hash = F.when(
        F.col("toxic"), F.hash(F.get(words, pos - 1), F.get(words, pos + 1))
    )
    stem = F.when(
        F.length(word) >= STEM_CHARS,
        F.concat(F.left(word, F.lit(STEM_CHARS)), F.lit("*")),
    )
    terms = tokens_df.select(
        F.explode(F.array(word, stem)).alias("term"), context_hash.alias("surroundings")
    )
    terms = terms.filter(F.length("term").between(1, MAX_TERM_CHARS)).groupBy("term")
    in_clean_text = F.isnull("surroundings")
    return terms.agg(
        F.count_distinct("surroundings").alias("toxic"),
        F.count_if(in_clean_text).alias("clean"),
    )


def _term_weights(counts_df: DataFrame, max_terms: int) -> dict[str, float]:
    toxic_total, clean_total = counts_df.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic_total or not clean_total:
        return {}
    # Log-likelihood ratio (abusive vs. ordinary term) of a single occurrence being in clean text.
    log_ratio = math.log(
        (toxic_total + clean_total) / (ABUSIVE_LIFT * toxic_total + clean_total)
    )
    total_log_ratio = (
        F.col("toxic") * (log_ratio + math.log(ABUSIVE_LIFT))
        + F.col("clean") * log_ratio
    )
    weight = 1 / (1 + (1 / ABUSIVE_FRACTION - 1) * F.exp(-total_log_ratio))
    top_terms_df = (
        counts_df.filter(weight >= MIN_WEIGHT)
        .orderBy(total_log_ratio.desc(), "term")
        .limit(max_terms)
    )
    return dict(top_terms_df.select("term", weight).collect())


def _best_threshold(matched_df: DataFrame) -> float:
    """Return the midpoint between adjacent weight density bins that minimizes misclassified examples."""
    density_bin = F.coalesce(
        F.pow(2.0, F.round(F.log2(_weight_density()), 1)), F.lit(0.0)
    )
    net_toxic = F.sum(F.when(F.col("toxic"), 1).otherwise(-1))
    densities, net_toxic_counts = zip(
        *sorted(matched_df.groupBy(density_bin).agg(net_toxic).collect())
    )
    errors = list(accumulate(net_toxic_counts, initial=0))
    best_split = errors.index(min(errors))
    edges = [0.0, *densities, 2 * densities[-1]]
    return (edges[best_split] + edges[best_split + 1]) / 2
