"""Strict CSV parsing for string columns.

``from_csv`` repairs malformed quoting and accepts padded or infinite numbers; reports must flag such lines instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent backtracking, so matching stays linear in the line length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def split_lines(text: Column | str) -> Column:
    """Strip any leading byte-order mark and split the text on LF or CRLF."""
    return F.split(F.regexp_replace(text, r"\A\x{FEFF}", ""), r"\r?\n")


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if a quote is unbalanced or misplaced."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"), raw_fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape doubled quotes."""
    content = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent. Return null for any other input."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(rf"\A{_NUMBER_PATTERN}\z") & (F.abs(number) < float("inf")), number
    )
