"""Range sharding along a Hilbert curve over several metadata columns.

A lexicographic sort only supports file skipping on the leading column. Rows that are adjacent on a
Hilbert curve are close in every column, so each shard covers a narrow range of each one and Parquet
statistics can prune on any of them. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    expr,
    get,
    greatest,
    lit,
    transform,
    when,
)

from arrears.llm.columns import let
from arrears.llm.frames import wrap_row_struct, unwrap_row_struct
from arrears.operators.measures import position, running, group_sum
from arrears.operators.projection import quoted
from arrears.operators.slices import with_window_measures
from arrears.parallel import map_concurrently

MAX_BITS = 12


def quantize_column(df: DataFrame, dimension: str, bits: int) -> Column:
    """Map a column of any sortable type to ``2 ** bits`` ordered cells; null maps to cell 0.

    Cells are based on exact quantiles, so skew does not waste cells. Only each cell's lower bound
    is collected to the driver, and rows are assigned to cells by binary search.
    """
    value = col(quoted(dimension))
    counts = (
        df.select(value.alias("value"))
        .where("value IS NOT NULL")
        .groupBy("value")
        .count()
    )
    boundaries = (
        with_window_measures(
            counts, [], ["value"], upto=running("count"), everything=group_sum("count")
        )
        .groupBy(
            expr(f"1 + (2 * upto - count) * {2**bits - 1} div (2 * everything) AS cell")
        )
        .agg(F.min("value").alias("value"))
        .orderBy("cell")
        .take(2**bits)
    )
    if not boundaries:
        return lit(0)
    lower_bounds = lit([row.value for row in boundaries]).cast(
        f"array<{counts.dtypes[0][1]}>"
    )
    boundary_index = aggregate(
        lit([2**level for level in reversed(range(bits))]),
        lit(0),
        lambda index, step: when(
            get(lower_bounds, index + step - 1) <= value, index + step
        ).otherwise(index),
    )
    return get(lit([0, *(row.cell for row in boundaries)]), boundary_index)


def compute_hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a point in a grid with ``2 ** bits`` cells per axis.

    Follows Skilling, "Programming the Hilbert curve" (2004): undo the curve's reflections and
    swaps level by level, interleave the bits of the axes, and decode the result as a Gray code.
    """
    if not 0 < bits * len(cells) < 64:
        raise ValueError("a curve needs between 1 and 63 bits in all")
    steps = expr(f"""flatten(transform(sequence({bits - 1}, 0), level ->
            transform(sequence(0, {len(cells) - 1}), axis ->
                named_struct('bit', shiftleft(1, level), 'axis', axis))))""")

    def is_bit_set(point: Column, step: Column) -> Column:
        return get(point, step.axis).bitwiseAND(step.bit) != 0

    def reflect_or_swap(point: Column, step: Column) -> Column:
        lower_bits = step.bit - 1
        swap_mask = point[0].bitwiseXOR(get(point, step.axis)).bitwiseAND(lower_bits)

        def get_xor_mask(axis: Column) -> Column:
            reflected = when(axis == 0, lower_bits).otherwise(0)
            swapped = when((axis == 0) | (axis == step.axis), swap_mask).otherwise(0)
            return when(is_bit_set(point, step), reflected).otherwise(swapped)

        return transform(point, lambda cell, axis: cell.bitwiseXOR(get_xor_mask(axis)))

    def decode_gray_code(point: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            return 2 * index + (index + is_bit_set(point, step).cast("int")) % 2

        return aggregate(steps, lit(0).cast("bigint"), append_bit)

    initial_point = array(*cells).cast("array<int>")
    return let(aggregate(steps, initial_point, reflect_or_swap), decode_gray_code)


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    size: Column,
    tiebreak: str = "doc_id",
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, the zero-based row number within the shard.

    Rows are sorted by Hilbert index and split into ranges of equal total ``size``. Each row is
    assigned by its midpoint, so a shard deviates from its target size by at most the largest row.
    The sort is distributed across all tasks, even when a third of the rows share the same metadata.

    Nulls sort first in each dimension, and a size that is null or below 1 is treated as 1. Rows with
    the same index are ordered by ``tiebreak``; duplicate rows get adjacent slots. Identical texts
    are not necessarily co-located. Existing columns with the three new names are replaced. Empty
    input produces empty output.
    """
    if shards < 1 or not 0 < bits <= MAX_BITS:
        raise ValueError(f"shards must be positive, and bits between 1 and {MAX_BITS}")
    cells = map_concurrently(
        df.sparkSession, lambda name: quantize_column(df, name, bits), dimensions
    )
    rows = wrap_row_struct(
        df,
        curve_index=compute_hilbert_index(cells, bits),
        tiebreak=col(quoted(tiebreak)),
        size=greatest(size.cast("bigint"), lit(1)),
    )
    sort_columns = ["curve_index", "tiebreak", "size"]
    shard_expr = (
        f"int(CAST(2 * upto - size AS decimal(20)) * {shards:d} div (2 * everything))"
    )
    sharded = with_window_measures(
        rows,
        [],
        sort_columns,
        place=position(),
        upto=running("size"),
        everything=group_sum("size"),
    ).withColumn("shard", expr(shard_expr))
    # Small enough to broadcast: one row per shard.
    shard_offsets = broadcast(
        sharded.groupBy("shard").agg(F.min("place").alias("start"))
    )
    return unwrap_row_struct(
        sharded.join(shard_offsets, "shard"),
        curve_index=col("curve_index"),
        shard=col("shard"),
        slot=expr("place - start"),
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write ``assign_hilbert_shards`` output to a new directory, one Hilbert range per file."""
    (
        sharded.withColumn("shard_part", expr(f"slot div {rows_per_file:d}"))
        .repartition("shard", "shard_part")
        .sortWithinPartitions("shard", "shard_part", "slot")
        .write.partitionBy("shard", "shard_part")
        .parquet(path)
    )
