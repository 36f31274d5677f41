"""Licence detection by canonical digest: normalise a text, hash it, and join it to known digests.

Normalisation follows the SPDX matching guidelines. It ignores only case, whitespace, punctuation,
comment markers, list numbers, copyright lines and equivalent spellings, so a licence with any
other word changed no longer matches. Only built-in Spark functions are used.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    from_json,
    inline,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from arrears.llm.columns import let
from arrears.llm.license_catalog import iter_license_texts
from arrears.operators.sizing import broadcast_if_small
from arrears.sources.scratch import materialize

# Maps spelling variants found in licences, or their stems, to a canonical spelling.
EQUIVALENT_SPELLINGS = {
    "&": " and ",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https:": "http:",
    "judgement": "judgment",
    "licenc": "licens",
    "non-": "non",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "sub-licens": "sublicens",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_START_PATTERN = r"(?md)^[^\p{L}\p{N}\n]{0,40}?"
# A wrapped line may begin with "copyright notice", so a symbol, year or placeholder must follow.
_COPYRIGHT_LINE_PATTERN = r"(?:copyright\h*(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)\h*\d{4}).*"
_LIST_NUMBER_PATTERN = r"(?:\d{1,2}|[a-z])[.)]\h+(?=\S)"
# This phrase is treated as part of the copyright line, unless it is the entire text.
_RIGHTS_RESERVED_TEXT = "all rights reserved"


def canonicalize_lines(text: Column) -> Column:
    """Split a text into canonical lines of alphanumeric words, dropping empty lines."""
    normalized = lower(coalesce(text, lit("")))
    normalized = regexp_replace(
        normalized,
        f"{_LINE_START_PATTERN}(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_NUMBER_PATTERN})",
        "",
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        normalized = replace(normalized, lit(variant), lit(canonical))
    # Preserve word boundaries: "a GPL licence" must not match "AGPL licence".
    lines = split(regexp_replace(normalized, r"[^\p{L}\p{N}\n]+", " "), "\n")
    return array_remove(transform(lines, lambda line: trim(line)), "")


def _digest(form: Column) -> Column:
    return when(form != "", sha2(form, 256))


def _whole(lines: Column) -> Column:
    """Join lines into the canonical full text, which is independent of line wrapping."""
    content_lines = when(
        size(lines) > 1, array_remove(lines, _RIGHTS_RESERVED_TEXT)
    ).otherwise(lines)
    return array_join(content_lines, " ")


def build_license_digests(license_texts: DataFrame) -> DataFrame:
    """Hash each ``text`` and deduplicate by ``digest``, keeping the ``license`` that sorts first."""
    digest = let(canonicalize_lines(col("text")), lambda lines: _digest(_whole(lines)))
    digests = license_texts.select(digest.alias("digest"), "license")
    return materialize(digests.groupBy("digest").agg(F.min("license").alias("license")))


def load_builtin_license_texts(spark: SparkSession) -> DataFrame:
    """Load the texts in ``license_catalog`` as a DataFrame of ``license`` and ``text``."""
    catalog_json = json.dumps(
        [{"license": name, "text": text} for name, text in iter_license_texts()]
    )
    rows = from_json(lit(catalog_json), "array<struct<license: string, text: string>>")
    return spark.range(1, numPartitions=1).select(inline(rows))


def scan_licenses(docs: DataFrame, license_texts: DataFrame | None = None) -> DataFrame:
    """Match each full ``text``, and each of its full lines, against the known ``license_texts``.

    Returns one row per document: ``doc_id``, the canonical ``text_digest``, the ``text_license``
    matching the full text, and the sorted ``licenses`` matching the full text or any single line.
    ``license_texts`` has ``license`` and ``text`` columns; pass a complete catalog, such as the
    SPDX list, to detect more licences.

    A text that is null or empty after normalisation has a null digest and no licences. Duplicate
    rows are collapsed, with null ids treated as equal. Other columns are not read.
    """
    known_digests = build_license_digests(
        load_builtin_license_texts(docs.sparkSession)
        if license_texts is None
        else license_texts
    )

    def build_lookup_keys(lines: Column) -> Column:
        def attach_text_digest(digests: Column) -> Column:
            text_digest = digests[0].alias("text_digest")
            return transform(
                digests, lambda digest: struct(text_digest, digest.alias("digest"))
            )

        return let(
            transform(concat(array(_whole(lines)), lines), _digest), attach_text_digest
        )

    doc_digests = docs.select(
        "doc_id", inline(let(canonicalize_lines(col("text")), build_lookup_keys))
    )
    return (
        doc_digests.join(broadcast_if_small(known_digests), "digest", "left")
        .groupBy("doc_id", "text_digest")
        .agg(
            expr("max(if(digest = text_digest, license, NULL)) AS text_license"),
            sort_array(collect_set("license")).alias("licenses"),
        )
    )
