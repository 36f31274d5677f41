"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, regexp_extract_all, transform

# A word is a sequence of characters other than ASCII whitespace, matching Python's ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Split text into words, returning an empty array for null input."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8, returning empty bytes for null input."""
    return coalesce(text, lit("")).cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once per row.

    An alias does not guarantee this: the optimizer may inline its expression into a filter or a
    lambda, where it would be re-evaluated for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]
