"""Redaction of PII and of correlated terms that could disclose it. Runs entirely in the JVM.

Masking an address is not enough if a name or street that only occurs with it remains. Following Sánchez and Batet,
"C-sanitized: A Privacy Model for Document Redaction and Sanitization" (2016), a term's *disclosure* of an entity is
their pointwise mutual information divided by the entity's information content, both computed from corpus-wide document
frequencies. It is 0 for a term that is independent of the entity and 1 for a term that never occurs without it.

The protected entities are the identifiers found in the corpus plus any terms the caller specifies. A term is a
case-insensitive run of letters and digits.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.expressions import let, match_spans, outermost_spans, replace_spans
from shelfcast.llm.identifiers import SPANS_TYPE, find_identifiers, label_span
from shelfcast.llm.rows import (
    MAX_BROADCAST_KEYS,
    join_row_results,
    row_key,
    text_or_empty,
)
from shelfcast.session import broadcast_if_small, materialize

TERM_KIND = "term"
REDACTION_TOKEN = "[REDACTED]"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class RedactionPolicy:
    """Controls which terms are redacted and what replaces them.

    A term is unsafe if its disclosure of any entity is at least ``max_disclosure``, however rare either is. It is
    replaced in all texts that mention an entity, or in every text if ``everywhere`` is set.

    ``protected`` terms are always replaced. ``broader`` maps a term to its hypernym (a more general word), which may
    have its own. A term is replaced by its nearest safe hypernym, or redacted if there is none.
    """

    max_disclosure: float = 0.9
    protected: Sequence[str] = ()
    broader: Mapping[str, str] = field(default_factory=dict)
    everywhere: bool = False

    def generalisations(self) -> list[tuple[str, int, str]]:
        """Return ``(term, distance, hypernym)`` for every direct or transitive hypernym of each term."""
        parents = {term.lower(): hypernym for term, hypernym in self.broader.items()}
        rows = []
        for term in parents:
            chain = [term]
            while hypernym := parents.get(chain[-1]):
                if hypernym.lower() in chain:
                    raise ValueError(f"{hypernym} is given as broader than itself")
                rows.append((term, len(chain), hypernym))
                chain.append(hypernym.lower())
        return rows


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Add each text's PII ``spans`` and the ``sanitised`` text with those spans replaced.

    A span has a ``kind``, ``start``, ``end``, ``value`` and ``replacement``. Identifiers are listed first and are
    replaced by their kind. Unsafe terms outside the identifiers follow, with the kind ``term``.

    Null or empty texts have no spans and are unchanged. Every row counts as a document, including duplicates and rows
    with a null id. Existing output columns are overwritten, and empty input produces empty output.
    """
    replacements = broadcast_if_small(_replacements(docs, policy), MAX_BROADCAST_KEYS)
    affected = (
        docs
        if policy.everywhere
        else docs.filter(F.size(_distinct_entities(policy)) > 0)
    )
    keyed = affected.select(F.explode_outer(F.array(row_key())).alias("row"), "text")
    terms = keyed.select(
        "row", F.posexplode(_extract_terms()).alias("place", "term")
    ).withColumn("term", _hash_term("term"))
    hits = terms.join(replacements, "term").groupBy("row")
    hits = hits.agg(F.collect_set(F.struct("place", "replacement")).alias("hits"))
    annotated = join_row_results(
        docs, broadcast_if_small(hits, MAX_BROADCAST_KEYS, F.size("hits")), _all_spans
    )
    sanitised = let(
        outermost_spans(F.col("spans")),
        lambda spans: replace_spans(
            F.col("text"), spans, lambda span: span.replacement
        ),
    )
    return annotated.withColumn("sanitised", sanitised)


def term_disclosures(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return the maximum ``disclosure`` of each hashed ``term`` that co-occurs with an entity."""
    with_entities = docs.select(
        "text", F.explode_outer(F.array(_distinct_entities(policy))).alias("entities")
    )
    texts = with_entities.filter(F.size("entities") > 0).groupBy(
        F.unhex(F.md5("text")).alias("text_id")
    )
    texts = texts.agg(
        F.count("*").alias("copies"),
        F.any_value("entities").alias("entities"),
        F.any_value(_distinct_term_hashes()).alias("terms"),
    )
    texts = materialize(texts, "mentioning-texts")

    terms = _with_hypernyms(
        texts.select("text_id", "copies", F.explode("terms").alias("term")), policy
    )
    cooccurrences = terms.join(_entity_mentions(texts), "text_id").groupBy(
        "entity", "n_entity", "term"
    )
    # Equal counts give equal disclosures, so deduplicate across entities to avoid skew on common terms.
    cooccurrences = (
        cooccurrences.agg(F.sum("copies").alias("n_both")).drop("entity").distinct()
    )

    # PMI(entity, term) / IC(entity), where PMI = IC + log P(entity | term).
    information_content = F.log(docs.count() / F.col("n_entity"))
    disclosure = 1 + F.try_divide(
        F.log(F.col("n_both") / F.col("n_term")), information_content
    )
    term_stats = cooccurrences.join(_document_frequencies(docs, policy), "term")
    return term_stats.groupBy("term").agg(F.max(disclosure).alias("disclosure"))


def _entity_mentions(texts: DataFrame) -> DataFrame:
    """Return ``text_id``, ``entity`` and its document frequency ``n_entity`` for each entity in each text.

    Entities that occur in exactly the same texts have the same disclosure scores and are merged. This avoids joining
    every address to every word on a page that lists thousands of addresses.
    """
    mentions = texts.select(
        "text_id", "copies", F.explode("entities").alias("identifier")
    )
    entities = mentions.groupBy("identifier").agg(
        F.sum("copies").alias("n_entity"),
        F.bit_xor(F.xxhash64("text_id")).alias("entity"),
    )
    entities = materialize(entities, "entities")
    return (
        mentions.join(entities, "identifier")
        .select("text_id", "entity", "n_entity")
        .distinct()
    )


def _document_frequencies(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return the document frequency ``n_term`` of each ``term``."""
    terms = docs.select(F.explode_outer(_distinct_term_hashes()).alias("term"))
    counts = terms.groupBy("term").agg(F.count("*").alias("n_term"))
    if policy.broader:
        taxonomy = _taxonomy(docs, policy)
        keyed = docs.select(F.explode_outer(F.array(row_key())).alias("row"), "text")
        hypernyms = keyed.select(
            "row", F.explode(_distinct_term_hashes()).alias("term")
        ).join(taxonomy, "term")
        row_counts = (
            hypernyms.groupBy("row", "term", "broader").count().drop("term").distinct()
        )
        counts = counts.union(row_counts.groupBy("broader").agg(F.sum("count")))
    return materialize(counts, "term-documents")


def _with_hypernyms(terms: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Add hypernym rows. A hypernym counts as occurring wherever it or any of its descendants does."""
    if not policy.broader:
        return terms
    hypernyms = terms.join(_taxonomy(terms, policy), "term").withColumn(
        "term", F.col("broader")
    )
    return terms.union(hypernyms.select(terms.columns)).distinct()


def _taxonomy(df: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Build a lookup from ``term`` to each hypernym's hash (``broader``), text (``word``) and distance (``steps``).

    A hypernym also maps to itself, but is hashed differently in that role: it may be safe as a hypernym and unsafe as
    a term.
    """
    rows = policy.generalisations()
    rows += {
        hypernym.lower(): (hypernym.lower(), 0, hypernym) for *_, hypernym in rows
    }.values()
    table = df.sparkSession.createDataFrame(rows, "term string, steps int, word string")
    return broadcast_if_small(
        table.withColumns(
            {"term": _hash_term("term"), "broader": F.xxhash64(_hash_term("word"))}
        )
    )


def _replacements(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return each unsafe ``term`` with its ``replacement``."""
    unsafe = (
        term_disclosures(docs, policy)
        .filter(F.col("disclosure") >= policy.max_disclosure)
        .select("term")
    )
    if policy.protected:
        protected_terms = docs.sparkSession.createDataFrame(
            [(term,) for term in policy.protected], "term string"
        )
        unsafe = unsafe.union(protected_terms.select(_hash_term("term"))).distinct()
    if not policy.broader:
        return unsafe.withColumn("replacement", F.lit(REDACTION_TOKEN))
    unsafe = materialize(unsafe, "unsafe-terms")
    safe_hypernyms = (
        _taxonomy(docs, policy)
        .filter("steps > 0")
        .join(unsafe.toDF("broader"), "broader", "left_anti")
    )
    nearest_hypernyms = safe_hypernyms.groupBy("term").agg(
        F.min_by("word", "steps").alias("replacement")
    )
    return unsafe.join(nearest_hypernyms, "term", "left").fillna(
        REDACTION_TOKEN, "replacement"
    )


def _all_spans(hits: Column) -> Column:
    """Return a struct of a text's ``spans``. ``hits`` holds the term index and replacement of each unsafe term."""

    def append_term_spans(identifiers: Column) -> Column:
        terms = let(
            match_spans(text_or_empty(), _TERM_PATTERN),
            lambda matches: F.transform(
                hits,
                lambda hit: label_span(matches[hit.place], TERM_KIND, hit.replacement),
            ),
        )
        standalone_terms = F.filter(
            outermost_spans(F.concat(identifiers, terms)),
            lambda span: span.kind == TERM_KIND,
        )
        return F.concat(
            identifiers,
            F.when(hits.isNotNull(), standalone_terms).otherwise(
                F.array().cast(SPANS_TYPE)
            ),
        )

    return F.struct(
        let(find_identifiers(text_or_empty()), append_term_spans).alias("spans")
    )


def _distinct_entities(policy: RedactionPolicy) -> Column:
    """Return the distinct hashes of a text's identifiers and protected terms."""
    entities = F.transform(find_identifiers(text_or_empty()), _hash_entity)
    if policy.protected:
        protected_hashes = F.array(
            *(_hash_term(F.lit(term)) for term in policy.protected)
        )
        entities = F.concat(
            entities, F.array_intersect(_distinct_term_hashes(), protected_hashes)
        )
    return F.array_distinct(entities)


def _hash_entity(span: Column) -> Column:
    """Hash an identifier, ignoring case and the formatting of card and phone numbers."""
    digits = F.regexp_replace(span.value, "[^0-9]", "")
    return F.xxhash64(
        span.kind,
        F.when(span.kind.isin("card", "phone"), digits).otherwise(F.lower(span.value)),
    )


def _extract_terms() -> Column:
    return F.regexp_extract_all(text_or_empty(), F.lit(_TERM_PATTERN), 0)


def _distinct_term_hashes() -> Column:
    return F.array_distinct(
        F.transform(_extract_terms(), lambda term: _hash_term(term))
    )


def _hash_term(term: Column | str) -> Column:
    return F.xxhash64(F.lower(term))
