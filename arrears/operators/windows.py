"""Row numbers, quantile buckets and running sums that avoid processing a group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct, xxhash64

from arrears.functions.values import percent
from arrears.operators.measures import group_size, position, running
from arrears.operators.skew import find_column_hot_keys, with_group_totals
from arrears.operators.slices import SortOrder, with_window_measures
from arrears.sources.scratch import materialize


def ntile_bucket(row_number: str, row_count: str, bucket_count: int) -> Column:
    """Return the ``ntile`` bucket for ``row_number``. Remainder rows go to the first buckets."""
    size = f"({row_count} div {bucket_count:d})"
    remainder = f"({row_count} % {bucket_count:d})"
    return expr(
        f"""1 + int(if({row_number} <= {remainder} * ({size} + 1),
            ({row_number} - 1) div ({size} + 1), ({row_number} - 1 - {remainder}) div {size}))"""
    )


def ntile_bucket_end(bucket: str, row_count: str, bucket_count: int) -> Column:
    """Return the row number of a bucket's last row, or null if the bucket is empty."""
    end_sql = f"{bucket} * ({row_count} div {bucket_count:d}) + least({bucket}, {row_count} % {bucket_count:d})"
    return expr(f"if({bucket} <= {row_count}, {end_sql}, NULL)")


def assign_surrogate_keys(
    df: DataFrame, output_col: str, order: SortOrder
) -> DataFrame:
    """Assign consecutive surrogate keys 1..N in the given order."""
    return with_window_measures(df, [], order, **{output_col: position()})


def number_rows_across_partitions(
    df: DataFrame,
    output_col: str,
    partition_keys: Sequence[str],
    order: Sequence[Column | str],
    has_header_sql: str = "false",
) -> DataFrame:
    """Convert the per-partition counter ``_row`` to row numbers 1..N without shuffling the rows.

    If a partition's rows match ``has_header_sql``, its first row is a header and is dropped.
    Each partition corresponds to one task, so the offset table is bounded by the job's task count.
    """
    partition_hash = xxhash64(*partition_keys).alias("_part_key")
    offset = F.sum("rows").over(Window.orderBy(*order)) - col("last_row")
    offsets_df = materialize(
        df.groupBy(*partition_keys)
        .agg(
            expr(f"count(*) - int(any({has_header_sql})) AS rows"),
            expr("max(_row) AS last_row"),
        )
        .select(
            partition_hash, offset.alias("_shift"), expr("last_row - rows AS _before")
        )
    )
    joined_df = (
        df.select("*", partition_hash)
        .join(broadcast(offsets_df), "_part_key")
        .where("_row > _before")
    )
    other_cols = "* EXCEPT (_part_key, _row, _shift, _before)"
    return joined_df.selectExpr(f"_row + _shift AS {output_col}", other_cols)


def number_rows(df: DataFrame, output_col: str) -> DataFrame:
    """Assign consecutive row numbers 1..N in the existing row order.

    Unlike ``assign_surrogate_keys``, this needs no sort. The rows are materialized first so that
    numbering is stable across task retries.
    """
    id_exprs = "spark_partition_id() AS _task", "monotonically_increasing_id() AS _row"
    indexed_df = materialize(df.selectExpr("*", *id_exprs), compact=True)
    return number_rows_across_partitions(
        indexed_df, output_col, ["_task"], ["_task"]
    ).drop("_task")


def with_quantile_buckets(
    df: DataFrame, keys: Sequence[str], order: SortOrder, bucket_count: int = 100
) -> DataFrame:
    """Add ``bucket``, splitting each group into ``bucket_count`` equal-frequency buckets."""
    ranked_df = with_window_measures(
        df, keys, order, _place=position(), _rows=group_size()
    )
    return ranked_df.withColumn(
        "bucket", ntile_bucket("_place", "_rows", bucket_count)
    ).drop("_place", "_rows")


def running_sum(
    df: DataFrame, keys: Sequence[str], order: SortOrder, value: str
) -> DataFrame:
    """Add ``running_sum``, the group's sum of ``value`` up to and including each row."""
    return with_window_measures(df, keys, order, running_sum=running(value))


def with_share_of_total(
    df: DataFrame, keys: Sequence[str], numerator: str, value: str
) -> DataFrame:
    """Add ``share``: ``numerator`` as a percentage of the group's sum of ``value``.

    The share is null if that sum is zero.
    """
    # Wrap the keys in a struct so that null keys form a regular group.
    keyed_df = materialize(df).withColumn("_group", struct(*keys))
    with_totals_df = with_group_totals(
        keyed_df,
        "_group",
        find_column_hot_keys(keyed_df, "_group"),
        _total=F.sum(value),
    )
    return with_totals_df.withColumn("share", percent(numerator, "_total")).drop(
        "_group", "_total"
    )
