"""PII detection for email addresses, IP addresses, card numbers and phone numbers, without Python UDFs."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.llm.expressions import let, match_spans

SPANS_TYPE = (
    "array<struct<kind string, start int, end int, value string, replacement string>>"
)


class IdentifierKind(NamedTuple):
    """Detection rule for one kind of identifier.

    ``hint`` is a cheap prefilter that must accept every text containing a match. Matches failing ``valid`` are dropped.
    """

    name: str
    hint: Callable[[Column], Column]
    pattern: str
    valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def weight_digit(digit: Column, i: Column) -> Column:
            weighted = digit.cast("int") * (i % 2 + 1)
            return F.when(weighted > 9, weighted - 9).otherwise(weighted)

        total = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weight_digit),
            F.lit(0),
            lambda a, b: a + b,
        )
        return F.when(F.length(digits).between(16, 19), total % 10 == 0)

    return let(_extract_digits(value), passes_luhn)


# The lookbehinds and possessive quantifiers do not affect the matches. They keep matching time linear and stack depth
# constant on very long runs of letters or digits.
IDENTIFIER_KINDS = (
    IdentifierKind(
        "email",
        lambda text: text.contains("@"),
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
    ),
    IdentifierKind(
        "ip",
        lambda text: text.rlike(r"\.[0-9]"),
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4_address,
    ),
    IdentifierKind(
        "card",
        lambda text: text.rlike("[0-9][0-9 -]{15}"),
        r"[0-9](?:[ -]?[0-9])++",
        _is_card_number,
    ),
    IdentifierKind(
        "phone",
        lambda text: text.contains("+"),
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
)


def find_identifiers(text: Column) -> Column:
    """Return all identifier spans, ordered by kind and then by start. Only spans of different kinds can overlap."""

    def find_spans(kind: IdentifierKind) -> Column:
        valid_matches = F.filter(
            match_spans(text, kind.pattern), lambda match: kind.valid(match.value)
        )
        spans = F.transform(
            valid_matches,
            lambda match: label_span(match, kind.name, F.lit(f"[{kind.name.upper()}]")),
        )
        return F.when(kind.hint(text), spans).otherwise(F.array().cast(SPANS_TYPE))

    return F.concat(*map(find_spans, IDENTIFIER_KINDS))


def label_span(match: Column, kind: str, replacement: Column) -> Column:
    """Convert a match to a span with the given ``kind`` and ``replacement`` text."""
    fields = (match[name].alias(name) for name in ("start", "end", "value"))
    return F.struct(
        F.lit(kind).alias("kind"), *fields, replacement.alias("replacement")
    )
