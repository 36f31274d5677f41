"""Row filters with optional arguments. None disables a filter; 0 is a valid filter value."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, like, lit

from arrears.functions.text import build_contains_pattern, fold, fold_literal


def filter_equals(df: DataFrame, **values: object) -> DataFrame:
    """Keep rows where every named column equals the given value."""
    for column, value in values.items():
        if value is not None:
            df = df.where(col(column) == value)
    return df


def filter_range(
    df: DataFrame, column: str, low: object = None, high: object = None
) -> DataFrame:
    """Keep rows where ``column`` is between ``low`` and ``high``, inclusive."""
    if low is not None:
        df = df.where(col(column) >= low)
    if high is not None:
        df = df.where(col(column) <= high)
    return df


def filter_contains(df: DataFrame, column: str, text: str | None) -> DataFrame:
    """Keep rows containing ``text``, ignoring case and accents. ``%`` and ``_`` are wildcards."""
    return (
        df.where(like(fold(column), build_contains_pattern(lit(text)))) if text else df
    )


def filter_prefixes(df: DataFrame, column: str, prefixes: Iterable[str]) -> DataFrame:
    """Keep rows where ``column`` starts with any of the prefixes, ignoring case and accents."""
    patterns = [re.escape(fold_literal(prefix)) for prefix in prefixes]
    return df.where(
        fold(column).rlike(f"^(?:{'|'.join(patterns)})") if patterns else lit(False)
    )


def filter_in(df: DataFrame, column: str, values: Iterable[object]) -> DataFrame:
    """Keep rows where ``column`` is in ``values``."""
    return df.where(col(column).isin(list(values)))


def drop_negative(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where ``column`` is zero or greater."""
    return filter_range(df, column, low=0)
