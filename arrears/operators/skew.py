"""Hot key detection and skew handling for joins and window aggregates.

Adaptive query execution splits a skewed join only when both sides are shuffled just for that join,
and never splits a window. These operators do not rely on it: they detect hot keys from a sample
before building the plan. The choice of hot keys affects only work distribution, never results.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, explode, expr, lit, pmod, sequence

from arrears.operators.projection import alias_columns, quoted
from arrears.operators.sizing import is_small, shuffle_width

# A key is hot if it reaches both this row count and this fraction of an average task's rows.
HOT_KEY_ROWS = 10_000
HOT_TASK_SHARE = 0.5
MAX_HOT_KEYS = 20_000
PROBED_FRACTION = 0.01
# Tables up to this size fit in a single task anyway, so they are not sampled.
UNPROBED_BYTES = 1 << 20

_SALTS_PER_TASK = 8


def _key_hash_in_sql(key: Sequence[str], hashes: Iterable[int]) -> str:
    hash_literals = ", ".join(f"{key_hash}L" for key_hash in sorted(hashes))
    return f"xxhash64({', '.join(map(quoted, key))}) IN ({hash_literals})"


@dataclass(frozen=True)
class KeySet:
    """A bounded set of keys of any type, stored as hashes mapped to their share of the rows.

    Membership checks must use the same column types as those the keys were hashed from.
    """

    shares: Mapping[int, float] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.shares)

    def holds(self, *key: str) -> Column:
        """Return a predicate that is true if a row's key is in the set."""
        return expr(_key_hash_in_sql(key, self.shares) if self else "false")

    def pieces(self, key: str, tasks: int) -> Column:
        """Return the number of salts needed to spread a row's key evenly, or 1 if not in the set.

        The count is proportional to the key's share, so all keys total a few dozen salts per task.
        Rounding up to powers of four keeps the expression short.
        """
        hashes_by_salt_count = defaultdict(list)
        for key_hash, share in self.shares.items():
            target_salts = max(share * tasks * _SALTS_PER_TASK, 2)
            hashes_by_salt_count[4 ** math.ceil(math.log(target_salts, 4))].append(
                key_hash
            )
        cases = (
            f"WHEN {_key_hash_in_sql([key], hashes)} THEN {n}"
            for n, hashes in hashes_by_salt_count.items()
        )
        return expr(f"CASE {' '.join(cases)} ELSE 1 END" if self else "1")


def find_hot_keys_by_column(df: DataFrame, columns: Sequence[str]) -> dict[str, KeySet]:
    """Find up to ``MAX_HOT_KEYS`` hot keys per column in a single sampled scan.

    Nulls are never hot because they never match in a join. ``df`` should be cheap to scan.
    """
    if is_small(df, UNPROBED_BYTES):
        return dict.fromkeys(columns, KeySet())
    min_share = max(HOT_TASK_SHARE / shuffle_width(df), 1 / MAX_HOT_KEYS)
    # The first entry is constant across rows, so its count is the sample size and it sorts first.
    stack_entries = ["-1, true, 0L"] + [
        f"{index}, {name} IS NOT NULL, xxhash64({name})"
        for index, name in enumerate(map(quoted, columns))
    ]
    top_counts = (
        df.sample(PROBED_FRACTION, seed=0)
        .selectExpr(
            f"stack({len(stack_entries)}, {', '.join(stack_entries)}) AS (place, filled, key_hash)"
        )
        .where("filled")
        .groupBy("place", "key_hash")
        .agg(expr("count(*) AS sampled"))
        .where(f"sampled >= {HOT_KEY_ROWS * PROBED_FRACTION}")
        .orderBy(desc("sampled"), "place")
        .take(1 + len(columns) * math.ceil(1 / min_share))
    )
    shares_by_column: dict[str, dict[int, float]] = {column: {} for column in columns}
    for row in top_counts[1:]:
        if (share := row.sampled / top_counts[0].sampled) >= min_share:
            shares_by_column[columns[row.place]][row.key_hash] = share
    return {column: KeySet(shares) for column, shares in shares_by_column.items()}


def find_column_hot_keys(df: DataFrame, column: str) -> KeySet:
    """Find the hot keys of a single column. See ``find_hot_keys_by_column``."""
    return find_hot_keys_by_column(df, [column])[column]


def repartition_unless_skewed(df: DataFrame, key: str, hot: KeySet) -> DataFrame:
    """Repartition by a non-null key so that downstream steps on that key share one shuffle.

    If there are hot keys, ``df`` is unchanged. Each step then reduces rows before its own shuffle.
    """
    return df if hot else df.repartition(key)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    *,
    hot: KeySet,
    spread_by: str,
) -> DataFrame:
    """Join a large DataFrame to a lookup table with few rows per key, salting the hot keys.

    Supports ``inner``, ``left``, ``semi`` and ``anti`` joins. Rows with a hot key are salted by
    ``spread_by``, a column that varies within the key. Only the lookup rows for hot keys are
    replicated, once per salt. A lookup table known to be very small is broadcast instead.
    """
    if not hot:
        return rows.join(lookup_df, key, how)
    if is_small(lookup_df, UNPROBED_BYTES):
        return rows.join(broadcast(lookup_df), key, how)
    salt_count = hot.pieces(key, shuffle_width(rows))
    salted_df = rows.withColumn("_salt", pmod(F.hash(spread_by), salt_count))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def skew_aware_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str, spread_by: str
) -> DataFrame:
    """Broadcast-join a small lookup, or sample ``rows`` for hot keys and use ``salted_join``."""
    if is_small(lookup_df):
        return rows.join(broadcast(lookup_df), key, how)
    return salted_join(
        rows,
        lookup_df,
        key,
        how,
        hot=find_column_hot_keys(rows, key),
        spread_by=spread_by,
    )


def with_group_totals(
    df: DataFrame, key: str, hot: KeySet, **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to every row.

    Regular keys use a window. Hot keys are aggregated separately and broadcast back, so their rows
    are not shuffled. The broadcast is bounded, with one row per hot key.
    """
    window = Window.partitionBy(key)
    window_cols = {
        name: aggregate.over(window) for name, aggregate in aggregates.items()
    }
    if not hot:
        return df.withColumns(window_cols)
    hot_df = df.where(hot.holds(key))
    hot_df = hot_df.join(
        broadcast(hot_df.groupBy(key).agg(*alias_columns(aggregates))), key
    )
    return df.where(~hot.holds(key)).withColumns(window_cols).unionByName(hot_df)


def distinct_with_totals(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Deduplicate rows, then add per-key aggregates. ``df`` should be cheap to scan."""
    hot = find_column_hot_keys(df, key)
    return with_group_totals(
        repartition_unless_skewed(df, key, hot).distinct(), key, hot, **aggregates
    )
