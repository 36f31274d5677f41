"""Pre-filtering for selective joins, so that most rows of a large table avoid the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from arrears.operators.lines import MAX_BITMAP_BITS, build_bitmap, with_bitmap_flag
from arrears.operators.sizing import is_small

_BITS_PER_KEY = 16
_MAX_EXACT_BYTES = 1 << 18


def split_by_possible_match(
    rows: DataFrame, others: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may match ``others`` on ``key`` and those that cannot.

    Both DataFrames should be cheap to scan and use the same key type. Large key sets are broadcast
    as a hash bitmap. The fuller the bitmap, the more false positives reach the join.
    """
    keys_df = others.select(key)
    if is_small(keys_df, _MAX_EXACT_BYTES):
        return rows.join(broadcast(keys_df), key, "semi"), rows.join(
            broadcast(keys_df), key, "anti"
        )
    bit_index_sql = f"pmod(xxhash64({key}), {min(_BITS_PER_KEY * keys_df.count() + 1, MAX_BITMAP_BITS)})"
    flagged_df = with_bitmap_flag(
        rows, build_bitmap(keys_df, bit_index_sql), bit_index_sql, "_maybe"
    )
    return flagged_df.where("_maybe").drop("_maybe"), flagged_df.where(
        "NOT _maybe"
    ).drop("_maybe")
