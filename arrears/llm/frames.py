"""Helpers for joining small results back to large documents without shuffling the documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, expr, lit, struct

from arrears.operators.projection import alias_columns
from arrears.operators.skew import find_column_hot_keys, salted_join
from arrears.sources.scratch import materialize

# Bloom filter size for ``flag_candidate_ids``: up to about two million 64-bit words.
BLOOM_FILTER_BITS = 1 << 27


def wrap_row_struct(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct and add working ``columns`` without name collisions."""
    return df.select(struct("*").alias("row"), *alias_columns(columns))


def unwrap_row_struct(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``columns``, replacing any fields with the same name."""
    fields = {
        name.lower(): df["row"][name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(fields | dict(zip(map(str.lower, columns), alias_columns(columns)))).values()
    )


def flag_candidate_ids(
    df: DataFrame, ids: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true for every row whose ``key`` is in ``ids``, with some false positives.

    Uses a fixed-size Bloom filter with one hash function, so a very large ID set raises the false
    positive rate while the broadcast size stays bounded. Null keys are never flagged.
    """
    word_index = expr(f"pmod(xxhash64({key}), {BLOOM_FILTER_BITS}) div 64")
    bitmask = expr(f"shiftleft(1L, int(pmod(xxhash64({key}), 64)))")
    bloom_filter = ids.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    is_candidate = col(key).isNotNull() & (
        coalesce("_bits", lit(0)).bitwiseAND(bitmask) != 0
    )
    joined = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    return joined.select(*df.columns, is_candidate.alias(flag_col))


def split_by_ids(
    df: DataFrame, ids: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidates whose ``key`` may be in ``ids`` and definite non-matches.

    Only the candidates need to be shuffled for a join.
    """
    flagged = flag_candidate_ids(df, ids, key, "_listed")
    return flagged.where("_listed").drop("_listed"), flagged.where("NOT _listed").drop(
        "_listed"
    )


def join_group_aggregates(
    df: DataFrame, key: str, salt_by: str, **aggregates: Column
) -> DataFrame:
    """Join per-group aggregates onto each row without forcing a group into a single partition.

    The aggregates are materialized first. This leaves a plain join that adaptive query execution
    can split even for keys below the salting threshold. ``df`` should be cheap to scan.
    """
    lookup = materialize(df.groupBy(key).agg(*alias_columns(aggregates)))
    return salted_join(
        df, lookup, key, "inner", hot=find_column_hot_keys(df, key), spread_by=salt_by
    )
