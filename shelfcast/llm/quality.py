"""Threshold-based quality rules, compiled into a single projection that runs entirely in the JVM.

Words are delimited by ASCII whitespace. Most rules follow Rae et al., "Scaling Language Models"
(2021), appendix A.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.expressions import let
from shelfcast.llm.rows import add_struct_fields, text_or_empty

REPEAT_NGRAM_SIZE = 3

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    a and are as at be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())


class QualityRule(NamedTuple):
    """A threshold rule. A document passes if ``count / per`` is between ``least`` and ``most``, inclusive.

    ``count`` and ``per`` are field names from :func:`text_counts`. Without ``per``, the bounds apply to the raw count.
    """

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


TOO_SHORT = QualityRule("too_short", "n_words", least=50)
REPETITIVE = QualityRule("repetitive", "n_repeat_words", "n_words", most=0.5)

RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule("word_length", "word_chars", "n_words", least=3, most=10),
    QualityRule("symbols", "n_symbols", "n_words", most=0.1),
    QualityRule("capitals", "n_capitals", "word_chars", most=0.4),
    QualityRule("stop_words", "n_stop_words", "n_words", least=0.02),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", most=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the :func:`text_counts` fields, ``failed_rules`` (names in rule order) and ``kept`` (true if none failed).

    All counts and ratios are 0 for null or empty texts. Bounds are inclusive. Rows are evaluated independently,
    regardless of id. Existing output columns are overwritten, and empty input produces empty output.
    """
    with_counts = add_struct_fields(docs, text_counts(text_or_empty(), stop_words))
    failed = F.array_compact(
        F.array(*(F.when(_violates_rule(rule), rule.name) for rule in rules)).cast(
            "array<string>"
        )
    )
    return with_counts.withColumns(
        {"failed_rules": failed, "kept": F.size(failed) == 0}
    )


def text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of the counts used by quality rules. Lines are split on line feeds; blank lines are ignored."""
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )

    def compute_counts(parts: Column) -> Column:
        words, lines = parts.words, parts.lines
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•‣◦▪]\s"))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    words = F.regexp_extract_all(text, F.lit(r"\S+"), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(F.struct(words.alias("words"), lines.alias("lines")), compute_counts)


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once. Sorting makes duplicate n-grams adjacent."""

    def build_entry(start: Column) -> Column:
        return F.concat_ws(
            " ",
            *(words[start + i] for i in range(REPEAT_NGRAM_SIZE)),
            start.cast("string"),
        )

    def filter_repeated(entries: Column) -> Column:
        return let(
            F.transform(
                entries, lambda entry: F.substring_index(entry, " ", REPEAT_NGRAM_SIZE)
            ),
            lambda ngrams: F.filter(
                entries,
                lambda _, i: (ngrams[i] == F.get(ngrams, i - 1))
                | (ngrams[i] == F.get(ngrams, i + 1)),
            ),
        )

    entries = F.sort_array(
        F.transform(
            F.sequence(F.lit(0), F.size(words) - REPEAT_NGRAM_SIZE), build_entry
        )
    )
    starts = F.transform(
        let(entries, filter_repeated),
        lambda entry: F.substring_index(entry, " ", -1).cast("int"),
    )
    covered = F.flatten(
        F.transform(
            starts,
            lambda start: F.array(*(start + i for i in range(REPEAT_NGRAM_SIZE))),
        )
    )
    return F.when(
        F.size(words) > REPEAT_NGRAM_SIZE, F.size(F.array_distinct(covered))
    ).otherwise(0)


def _violates_rule(rule: QualityRule) -> Column:
    value = (
        F.coalesce(F.try_divide(rule.count, rule.per), F.lit(0.0))
        if rule.per
        else F.col(rule.count)
    )
    return (value < F.lit(rule.least)) | (value > F.lit(rule.most))
