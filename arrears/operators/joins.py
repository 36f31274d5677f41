"""Star schema joins. Lookup tables are broadcast only after a size check."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.operators.dedup import keep_last
from arrears.operators.projection import select_and_rename, quoted
from arrears.operators.sizing import broadcast_if_small
from arrears.operators.skew import KeySet, find_hot_keys_by_column, salted_join


def build_key_crosswalk(
    raw_df: DataFrame,
    canonical_df: DataFrame,
    on: str,
    key: str,
    order_col: str = "line_no",
) -> DataFrame:
    """Map each key in ``raw_df`` (``old_id``) to its key in ``canonical_df`` (``new_id``).

    ``on`` is the join column. Duplicate raw keys use their last row, so remapping never
    multiplies rows.
    """
    old_ids = select_and_rename(
        keep_last(raw_df, [key], [order_col]), {key: "old_id", on: on}
    )
    # Grouping one side by ``on`` keeps Spark's join size estimate small enough to broadcast.
    new_ids = canonical_df.groupBy(on).agg(F.min(key).alias("new_id"))
    # Single-partition inputs are sort-merge joined in place, without waiting for a broadcast.
    return old_ids.hint("merge").join(new_ids, on).select("old_id", "new_id", on)


def remap_key(
    df: DataFrame, column: str, crosswalk: DataFrame, into: str | None = None
) -> DataFrame:
    """Remap a key via a crosswalk, in place or ``into`` a new column. Unmapped keys become null."""
    mapping_df = select_and_rename(
        crosswalk, {"old_id": column, "new_id": into or "_new_id"}
    )
    joined_df = df.join(broadcast_if_small(mapping_df), column, "left")
    if into:
        return joined_df
    return joined_df.selectExpr(
        *(f"_new_id AS {c}" if c == column else quoted(c) for c in df.columns)
    )


def enrich(df: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Left-join ``lookup_df``, which must have at most one row per join key."""
    return df.join(lookup_df, on, "left")


def star_join(fact_df: DataFrame, *lookups: tuple[DataFrame, str, str]) -> DataFrame:
    """Inner-join a fact table to dimensions given as (DataFrame, foreign key, primary key)."""
    for dim_df, foreign_key, primary_key in lookups:
        lookup_df = dim_df.withColumnRenamed(primary_key, foreign_key)
        fact_df = fact_df.join(broadcast_if_small(lookup_df), foreign_key)
    return fact_df


def filter_linked_members(
    dim_df: DataFrame, bridge_df: DataFrame, key: str, fk: str
) -> DataFrame:
    """Return the dimension rows referenced by a bridge table, once each (a left semi join)."""
    return dim_df.join(
        select_and_rename(bridge_df, {fk: key}).distinct(), key, "left_semi"
    )


def drop_orphans(
    child_df: DataFrame,
    parents: Mapping[str, DataFrame],
    hot_keys: Mapping[str, KeySet] | None = None,
) -> DataFrame:
    """Keep rows whose foreign keys all match a parent row.

    ``child_df`` must not contain duplicate rows. ``parents`` maps each foreign key to a
    single-column DataFrame of parent keys. If omitted, ``hot_keys`` is detected from ``child_df``.
    """
    hot_keys = hot_keys or find_hot_keys_by_column(child_df, list(parents))
    valid_df = child_df.withColumn("_row", F.hash(*child_df.columns))
    for fk, parent_df in parents.items():
        valid_df = salted_join(
            valid_df, parent_df.toDF(fk), fk, "semi", hot=hot_keys[fk], spread_by="_row"
        )
    return valid_df.select(*child_df.columns)
