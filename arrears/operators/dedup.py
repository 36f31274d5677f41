"""Unions and order-based deduplication.

Each task deduplicates locally before the shuffle, so it emits one row per key regardless of skew.
Spark does this automatically for a filter on ``row_number``, as a partial ``WindowGroupLimit``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by

from arrears.operators.projection import quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Iterable[str]
) -> DataFrame:
    keys_sql = ", ".join(map(quoted, keys))
    row_num = f"row_number() OVER (PARTITION BY {keys_sql} ORDER BY {', '.join(order_by)}) AS _place"
    deduped_df = df.selectExpr("*", row_num).where("_place = 1")
    return deduped_df.selectExpr(*map(quoted, keys), f"* EXCEPT (_place, {keys_sql})")


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, with the key columns moved to the front.

    Only identical rows may tie on ``order_by``. The result is partitioned and sorted by the key,
    so a subsequent join on it needs no shuffle or sort.
    """
    return _deduplicate_by_key(df, keys, map(quoted, order_by))


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row for each key. See ``keep_first``."""
    return _deduplicate_by_key(
        df, keys, (f"{quoted(column)} DESC" for column in order_by)
    )


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns``, treating nulls as equal."""
    return df.select(*columns).distinct()


def nullify_duplicates(
    df: DataFrame, column: str, order_col: str, row_key: str | None = None
) -> DataFrame:
    """Keep the first occurrence of each value in ``column`` and set later ones to null.

    First occurrences are joined back on ``row_key``, a unique column that defaults to
    ``order_col``. Joining on the value would send all rows sharing a placeholder to one task.
    """
    row_key = row_key or order_col
    first_df = (
        df.where(f"{quoted(column)} IS NOT NULL")
        .groupBy(column)
        .agg(min_by(row_key, order_col).alias(row_key))
    )
    return (
        df.drop(column)
        .join(first_df, row_key, "left")
        .selectExpr(*map(quoted, df.columns))
    )


def union_tagged(
    dfs: Mapping[str, DataFrame], tag_col: str, keys: Sequence[str]
) -> DataFrame:
    """Union DataFrames, labelled in ``tag_col``, and deduplicate, preferring earlier inputs."""
    tagged_df = union_all(
        df.withColumns({tag_col: lit(label), "_precedence": lit(precedence)})
        for precedence, (label, df) in enumerate(dfs.items())
    )
    return keep_first(tagged_df, keys, ["_precedence"]).drop("_precedence")
