"""Text normalization for word list matching: folds homoglyphs, diacritics and leetspeak to plain letters."""

from __future__ import annotations

import re
import unicodedata

# Maps Cyrillic, Greek and phonetic letters (in that order) to the Latin letters they resemble.
HOMOGLYPHS = dict(
    zip(
        "авекмнорстухѕіјһԁԛԝ" "ΒΖΗΜΝΥαβεικνορτυχω" "ıɑɡłø",
        "abekmhopctyxsijhdqw" "bzhmnyabeikvoptuxw" "iaglo",
        strict=True,
    )
)

# Maps leetspeak digits and symbols to letters. Note that "1" can also stand for "l".
LEET_SUBSTITUTIONS = dict(zip("01345789@$!", "oieastbgasi", strict=True))

_LEET_RUN_PATTERN = re.compile("[0-9@$!]+")
_LEET_TO_LETTERS = str.maketrans(LEET_SUBSTITUTIONS)
_SYMBOLS_TO_SPACES = str.maketrans("@$!", "   ")


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        self[code_point] = "".join(
            map(_fold_character, unicodedata.normalize("NFKD", chr(code_point)))
        )
        return self[code_point]


_FOLDING_TABLE = _LazyTranslationTable()


def fold_text(text: str) -> str:
    """Normalize text to plain lowercase words joined by single spaces. Numbers not adjacent to a letter are kept."""
    return " ".join(
        _LEET_RUN_PATTERN.sub(_fold_leet_run, text.translate(_FOLDING_TABLE)).split()
    )


def _fold_character(character: str) -> str:
    if unicodedata.category(character) in ("Mn", "Mc", "Me", "Cf"):
        return ""
    if not (character.isalnum() or character in LEET_SUBSTITUTIONS):
        return " "
    lower = character.casefold()
    return HOMOGLYPHS.get(character) or HOMOGLYPHS.get(lower, lower)


def _fold_leet_run(run: re.Match) -> str:
    """Decode a leetspeak run adjacent to a letter. A word's trailing symbols and leading "!" are stripped instead."""
    after_letter = run.string[run.start() - 1 : run.start()].isalpha()
    before_letter = run.string[run.end() : run.end() + 1].isalpha()
    if not (after_letter or before_letter):
        return run[0].translate(_SYMBOLS_TO_SPACES)
    if not before_letter:
        return run[0].rstrip("@$!").translate(_LEET_TO_LETTERS)
    return (run[0] if after_letter else run[0].lstrip("!")).translate(_LEET_TO_LETTERS)
