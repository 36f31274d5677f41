"""Classify nature and status names into the tax and status groups used in reports."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_extract, try_element_at

from arrears.functions.text import fold, fold_literal

IN_COLLECTION = "Em cobranca"
CANCELLED = "Cancelada"
PAID = "Quitada"
UNGROUPED = "Outros"

# Nature name prefixes for each tax group.
TAX_PREFIXES = {
    "IPTU": ["IPTU"],
    "ISS": ["ISS"],
    "Taxas": ["Taxa"],
    "Multas": ["Multa"],
    "ITBI": ["ITBI"],
}

# Status name prefixes and additional exact-match names for each status group.
STATUS_PREFIXES = {
    IN_COLLECTION: ["Cobrança"],
    CANCELLED: ["Cancelada"],
    PAID: ["Paga"],
}
STATUS_NAMES = {
    IN_COLLECTION: [
        "Parcelada",
        "Leilão",
        "Arrematação",
        "Negociada",
        "Parcelamento Irregular",
    ],
    CANCELLED: ["Migracao Cancelamento"],
    PAID: ["Migracao Pagos"],
}

_GroupKeywords = Mapping[str, Sequence[str]]


def _classify_name(
    name: Column | str, prefixes: _GroupKeywords, exact_names: _GroupKeywords
) -> Column:
    """Return the group whose prefix or exact name matches the folded name, or null."""
    rules = [
        (fold_literal(keyword), anchor, group)
        for keywords_by_group, anchor in ((prefixes, ""), (exact_names, r"\z"))
        for group, keywords in keywords_by_group.items()
        for keyword in keywords
    ]
    pattern = "|".join(re.escape(keyword) + anchor for keyword, anchor, _ in rules)
    lookup = expr(
        "map("
        + ", ".join(f"'{keyword}', '{group}'" for keyword, _, group in rules)
        + ")"
    )
    return try_element_at(lookup, regexp_extract(fold(name), f"^(?:{pattern})", 0))


def tax_group(nature_name: Column | str) -> Column:
    """Map a nature name to one of the five tax groups or null, ignoring case and accents."""
    return _classify_name(nature_name, TAX_PREFIXES, {})


def status_group(status_name: Column | str) -> Column:
    """Map a status name to in collection, cancelled, paid or null, ignoring case and accents."""
    return _classify_name(status_name, STATUS_PREFIXES, STATUS_NAMES)
