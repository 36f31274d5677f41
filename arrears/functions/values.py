"""Strict parsing of timestamps, numbers and tax ids. Unparseable values become null.

Spark's casts are more lenient than the feed formats (they trim whitespace, and accept ``2020`` as a
timestamp or ``1e3`` as an amount), so each parser validates the text against a regex first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_date,
    expr,
    lit,
    lpad,
    regexp_replace,
    translate,
    when,
)

MONEY_TYPE = "decimal(15,2)"
MONEY_TOTAL_TYPE = "decimal(25,2)"
MIN_ENTRY_DATE = "1980-01-01"

_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)?\z"
_INTEGER_PATTERN = r"^-?\d+\z"
_DECIMAL_PATTERN = r"^-?\d+(?:\.\d+)?\z"
_FLOAT_PATTERN = r"^(?:-?(?:\d+(?:\.\d+)?(?:[eE][-+]?\d+)?|Infinity)|NaN)\z"
_USER_NUMBER_PATTERN = r"^ *\d+ *\z"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(pattern), text.try_cast(data_type))


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional space or ``T`` and ``HH:mm:ss[.ffffff]``; no zone."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp_ntz")


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional minus sign as ``data_type``; null on overflow."""
    return _cast_if_matches(text, _INTEGER_PATTERN, data_type)


def parse_money(text: Column) -> Column:
    """Parse a plain decimal number and round it to cents, with ties away from zero."""
    return _cast_if_matches(text, _DECIMAL_PATTERN, MONEY_TYPE)


def parse_as(text: Column, data_type: str) -> Column:
    """Strictly parse text as any data type used in the feed schemas.

    Digits beyond a decimal type's scale are truncated, because rounding here and again to cents
    could cause a double-rounding error.
    """
    if data_type == "string":
        return text
    if decimal_match := re.fullmatch(r"decimal\(\d+,(\d+)\)", data_type):
        truncated = regexp_replace(text, rf"(\.\d{{{decimal_match[1]}}})\d+\z", "$1")
        return when(text.rlike(_DECIMAL_PATTERN), truncated.try_cast(data_type))
    patterns = {
        "int": _INTEGER_PATTERN,
        "bigint": _INTEGER_PATTERN,
        "double": _FLOAT_PATTERN,
        "timestamp_ntz": _TIMESTAMP_PATTERN,
    }
    return _cast_if_matches(text, patterns[data_type], data_type)


def parse_debt_number(text: Column) -> Column:
    """Parse a user-entered debt number, allowing leading zeros and surrounding spaces."""
    return _cast_if_matches(text, _USER_NUMBER_PATTERN, "bigint")


def round_to_cents(amount: Column) -> Column:
    """Round an amount to cents, with ties away from zero; null if its magnitude reaches 10^13."""
    return amount.try_cast(MONEY_TYPE)


def sum_money(amount_sql: str) -> Column:
    """Return the exact sum of a monetary SQL expression, or 0 if there are no non-null values."""
    return expr(f"CAST(coalesce(sum({amount_sql}), 0) AS {MONEY_TOTAL_TYPE})")


def percent(numerator: str, denominator: str) -> Column:
    """Return one SQL expression as an unrounded percentage of another; null on division by zero."""
    return expr(f"try_divide(double({numerator}), double({denominator})) * 100")


def clamp_timestamp(timestamp: Column, lower_bound: str = MIN_ENTRY_DATE) -> Column:
    """Clamp a timestamp to ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    min_timestamp = lit(lower_bound).cast("timestamp_ntz")
    return when(timestamp < min_timestamp, min_timestamp).otherwise(timestamp)


def entry_time(text: Column) -> Column:
    """Parse a debt's entry timestamp and clamp it to 1980 or later; null if unparseable."""
    return clamp_timestamp(parse_timestamp(text))


def age_in_years(year: Column, as_of_year: int | None = None) -> Column:
    """Return the calendar years from ``year`` to ``as_of_year`` (default: the current year)."""
    end_year = F.year(current_date()) if as_of_year is None else lit(as_of_year)
    return end_year - year


def normalize_tax_id(text: Column | str, length: int) -> Column:
    """Strip punctuation from a tax id and zero-pad it; null for free text and placeholders.

    A placeholder is a single repeated digit. Check digits are not validated.
    """
    stripped = translate(text, "./-", "")
    valid_pattern = rf"^(?!0+\z)(?!(\d)\1{{{length - 1}}}\z)\d{{1,{length}}}\z"
    return when(stripped.rlike(valid_pattern), lpad(stripped, length, "0"))


def has_valid_check_digits(tax_id: str, length: int, max_weight: int) -> Column:
    """Return whether a zero-padded tax id ends in two valid modulo-11 check digits.

    Weights increase from 2 to ``max_weight``, right to left, and then wrap around.
    """

    def build_check_digit_sql(position: int) -> str:
        weighted_sum = " + ".join(
            f"int(substr({tax_id}, {position - 1 - offset}, 1)) * {2 + offset % (max_weight - 1)}"
            for offset in range(position - 1)
        )
        return f"int(substr({tax_id}, {position}, 1)) = ({weighted_sum}) * 10 % 11 % 10"

    return expr(
        f"{build_check_digit_sql(length - 1)} AND {build_check_digit_sql(length)}"
    )
