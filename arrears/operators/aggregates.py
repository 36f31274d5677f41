"""Aggregation and pivot helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
)

PERCENT_DECIMALS = 5


def count_by(
    df: DataFrame, keys: Sequence[str], output_col: str = "count"
) -> DataFrame:
    """Count the rows in each non-empty group."""
    return df.groupBy(*keys).agg(count("*").alias(output_col))


def sum_by(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Sum ``value_col`` per group, keeping the column name."""
    return df.groupBy(*keys).agg(F.sum(value_col).alias(value_col))


def percent_by(
    df: DataFrame,
    keys: Sequence[str],
    conditions: Mapping[str, Column],
    weight: str | None = None,
) -> DataFrame:
    """Compute the percentage of each group's rows that match each condition, rounded half-up.

    For pre-aggregated input, ``weight`` names the row count column. Rounding uses integer
    arithmetic, so it is exact for groups of any size.
    """
    row_weight = col(weight) if weight else lit(1)
    total = F.sum(row_weight)
    scale = 10**PERCENT_DECIMALS

    def percent_expr(condition: Column) -> Column:
        matched = F.sum(when(condition, row_weight).otherwise(0)).cast("decimal(20,0)")
        return call_function("div", matched * (200 * scale) + total, total * 2) / scale

    return df.groupBy(*keys).agg(
        *(percent_expr(c).alias(name) for name, c in conditions.items())
    )


def pivot_fixed(
    df: DataFrame,
    index: str,
    column: str,
    values: str,
    labels: Sequence[str],
    fill: float = 0.0,
) -> DataFrame:
    """Pivot ``column`` on fixed labels, averaging ``values``. Empty cells default to ``fill``."""
    row_label = col(column)
    value = col(values).cast("double")
    agg_exprs = (
        coalesce(avg(when(row_label == label, value)), lit(fill)).alias(label)
        for label in labels
    )
    return df.groupBy(index).agg(*agg_exprs)


def create_labels_df(
    spark: SparkSession, column: str, labels: Sequence[str]
) -> DataFrame:
    """Create one row per label. Union this with an aggregation's input to retain empty groups."""
    return spark.range(0, 1, 1, 1).select(explode(lit(list(labels))).alias(column))
