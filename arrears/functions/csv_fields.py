"""Strict parsing of CSV records.

A field either contains no double quotes or is fully quoted, with embedded quotes doubled. Spark's
CSV parser silently repairs malformed quoting, so records are split with a regex that detects it
instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    lit,
    regexp_extract_all,
    when,
)

# Possessive quantifiers keep matching linear and non-recursive for records of any length.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, keeping their quotes. Return null if the quoting is malformed."""
    terminated = concat(record, lit(","))
    return when(~record.contains('"'), F.split(record, ",")).when(
        terminated.rlike(rf"^(?:(?:{_FIELD_PATTERN}),)++\z"),
        regexp_extract_all(terminated, lit(f"({_FIELD_PATTERN}),")),
    )


def unquote_sql(field: str) -> str:
    """Return a SQL expression that unquotes and unescapes a raw field."""
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if(startswith({field}, '"'), {unquoted}, {field})"""


def parse_csv_records(
    records: DataFrame, text_column: str, field_names: Sequence[str]
) -> DataFrame:
    """Parse ``text_column``, adding a ``malformed`` flag and one string column per field name.

    Each record must have ``width``, its header's field count, and ``places``, the 1-based positions
    of ``field_names`` in that header. Empty values, fields missing from the header and all fields
    of a malformed record are null.
    """
    # Use a generator so the split runs once: Spark does not push filters on the fields below it.
    split = records.withColumn(
        "_fields", explode(array(split_raw_fields(col(text_column))))
    )
    raw_field_exprs = (
        f"if(malformed, NULL, element_at(_fields, places[{index}])) AS _field{index}"
        for index in range(len(field_names))
    )
    value_columns = (
        expr(f"nullif({unquote_sql(f'_field{index}')}, '')").alias(name)
        for index, name in enumerate(field_names)
    )
    return (
        split.selectExpr("*", "(array_size(_fields) = width) IS NOT TRUE AS malformed")
        .selectExpr("*", *raw_field_exprs)
        .select(*records.columns, "malformed", *value_columns)
    )
