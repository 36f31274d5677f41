"""Helpers for selecting, renaming and casting columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from arrears.model import ColumnTypes, to_spark_type


def quoted(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def select_and_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select the columns in ``mapping`` in order, renaming each to its mapped name."""
    return df.selectExpr(
        *(f"{quoted(old)} AS {quoted(new)}" for old, new in mapping.items())
    )


def conform_types(df: DataFrame, column_types: ColumnTypes) -> DataFrame:
    """Select the declared columns and cast them to their types, failing on any invalid value.

    Use ``check_column_types`` to list invalid values instead of failing on the first.
    """
    actual_types = dict(df.dtypes)

    def build_cast_sql(name: str, target_type: str) -> str:
        column = quoted(name)
        if actual_types[name] == target_type:
            return column
        error_sql = f"raise_error('{name} cannot be read as {target_type}: ' || string({column}))"
        cast_sql = f"coalesce(try_cast({column} AS {target_type}), {error_sql})"
        return f"if({column} IS NULL, NULL, {cast_sql}) AS {column}"

    return df.selectExpr(
        *(build_cast_sql(name, to_spark_type(t)) for name, t in column_types.items())
    )


def create_empty_df(spark: SparkSession, column_types: ColumnTypes) -> DataFrame:
    """Create an empty DataFrame with the declared schema."""
    null_exprs = (
        f"CAST(NULL AS {to_spark_type(t)}) AS {quoted(name)}"
        for name, t in column_types.items()
    )
    return spark.range(1).selectExpr(*null_exprs).where("false")
