"""Text normalization for case- and accent-insensitive comparison."""

from __future__ import annotations

import unicodedata
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, nullif, regexp_replace, translate, trim

# Code points of the Latin, Greek and Cyrillic letters and their combining accents.
_CODE_POINT_RANGES = (range(0x0041, 0x0530), range(0x1E00, 0x2000))


def fold_literal(text: str) -> str:
    """Lowercase a Python string and strip its accents, as ``fold`` does for a column."""
    decomposed = unicodedata.normalize("NFD", text.lower())
    return "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    )


_FOLDED_CHARS = {
    char: fold_literal(char) for char in map(chr, chain(*_CODE_POINT_RANGES))
}
_CHAR_REPLACEMENTS = {
    char: folded for char, folded in _FOLDED_CHARS.items() if folded and folded != char
}
_ACCENTS = "".join(char for char, folded in _FOLDED_CHARS.items() if not folded)


def fold(text: Column | str) -> Column:
    """Lowercase text and strip precomposed or combining accents, keeping whitespace and punctuation.

    Collations are not an option: ``LIKE`` does not support accent-insensitive ones, and they also
    treat distinct letters as equal and ignore control characters.
    """
    return translate(
        text,
        "".join(_CHAR_REPLACEMENTS) + _ACCENTS,
        "".join(_CHAR_REPLACEMENTS.values()),
    )


def fold_name(name: Column | str) -> Column:
    """Apply ``fold``, collapse repeated spaces and trim the result."""
    return trim(regexp_replace(fold(name), " {2,}", " "))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def build_contains_pattern(text: Column | str) -> Column:
    """Build a ``LIKE`` pattern that matches a user's search text anywhere in folded text.

    ``%`` and ``_`` remain wildcards. A backslash escapes the next character, and a trailing one is
    literal. Escapes are rewritten because Spark only allows them before a wildcard or a backslash.
    """
    escaped = regexp_replace(fold(text), r"(?s)(\\[\\%_])|\\(.)|(\\)\z", "$1$2$3$3")
    return concat(lit("%"), escaped, lit("%"))
