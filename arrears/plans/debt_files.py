"""Parsing of additional debt files, stored as raw CSV with one row per ``file_id`` and ``line_no``.

Each file has its own header, and each record is a single line.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, regexp_replace

from arrears.functions.csv_fields import (
    split_raw_fields,
    unquote_sql,
    parse_csv_records,
)
from arrears.functions.values import (
    entry_time,
    parse_integer,
    parse_money,
    parse_timestamp,
)
from arrears.model import DEBT_RECORD_SCHEMA
from arrears.operators.projection import alias_columns
from arrears.operators.skew import find_column_hot_keys, salted_join

FIELDS = list(DEBT_RECORD_SCHEMA)

_BYTE_ORDER_MARK = r"^\x{FEFF}"


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``header``, column count (``width``) and field positions (``places``)."""
    positions_sql = ", ".join(
        f"nullif(int(array_position(names, '{field.replace('_', '')}')), 0)"
        for field in FIELDS
    )
    lowercase_sql = (
        f"translate({unquote_sql('name')}, '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    return (
        lines_df.where("line_no = 1")
        .select(
            "file_id", regexp_replace("line_text", _BYTE_ORDER_MARK, "").alias("header")
        )
        .where("header <> ''")
        .withColumn("names", split_raw_fields(col("header")))
        .withColumn("names", expr(f"transform(names, name -> {lowercase_sql})"))
        .selectExpr(
            "file_id",
            "header",
            "array_size(names) AS width",
            f"array({positions_sql}) AS places",
        )
    )


def read_lines(lines_df: DataFrame) -> DataFrame:
    """Parse data lines into eight string fields and a ``malformed`` flag, keeping ``line_text``.

    Fields are matched by header name, ignoring case. Empty values and columns missing from the
    header are null, as are all fields of a line that does not conform to its header.
    """
    data_lines_df = salted_join(
        lines_df.where("line_no <> 1 AND line_text <> ''"),
        _parse_headers(lines_df),
        "file_id",
        "left",
        hot=find_column_hot_keys(lines_df, "file_id"),
        spread_by="line_no",
    )
    parsed_df = parse_csv_records(
        data_lines_df.where("line_text IS DISTINCT FROM header"), "line_text", FIELDS
    )
    return parsed_df.select("file_id", "line_no", "malformed", *FIELDS, "line_text")


def conform_lines(parsed_df: DataFrame) -> DataFrame:
    """Cast the string fields to their declared types and list any failures in ``bad_columns``.

    An unparseable entry timestamp is not an error: it becomes null, as in the main load.
    """
    typed_cols = {
        field: parse_integer(col(field), data_type)
        for field, data_type in DEBT_RECORD_SCHEMA.items()
        if data_type in ("int", "bigint")
    }
    typed_cols["dat_cadastramento"] = entry_time(col("dat_cadastramento"))
    typed_cols["dat_situacao"] = parse_timestamp(col("dat_situacao"))
    typed_cols["val_saldo"] = parse_money(col("val_saldo"))
    failures_sql = ", ".join(
        f"if({field} IS NOT NULL AND typed_{field} IS NULL, '{field}', NULL)"
        for field in FIELDS
        if field != "dat_cadastramento"
    )
    typed_df = parsed_df.select(
        "*",
        *alias_columns(
            {f"typed_{name}": column for name, column in typed_cols.items()}
        ),
    )
    return typed_df.selectExpr(
        "file_id",
        "line_no",
        "malformed",
        *(f"typed_{field} AS {field}" for field in FIELDS),
        f"concat_ws(',', {failures_sql}) AS bad_columns",
        "line_text",
    )
