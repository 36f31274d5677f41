"""Ordered window functions that scale to groups of any size.

A standard window sorts each group in a single task, so ranking over five tax groups would use five
tasks regardless of cluster size. This module uses three steps instead:

1. Sample the rows to find range boundaries that split the sort order into similarly sized slices.
2. Shuffle the rows once and apply a standard window within each slice.
3. Correct the few groups that span a boundary using partial aggregates from their other slices.

For example, a row's rank is its rank within its slice plus its group's row count in earlier
slices. The boundaries are literals in the plan, so slicing is deterministic across task retries.

Sort keys and measure inputs are SQL expressions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, from_json, lit, to_json, xxhash64
from pyspark.sql.types import ArrayType, DecimalType

from arrears.operators.measures import WindowMeasure
from arrears.operators.sizing import shuffle_width
from arrears.operators.skew import KeySet
from arrears.sources.scratch import materialize_with_count

SLICE_COLUMN = "_slice"
MAX_SLICES = 1 << 15
_SLICES_PER_TASK = 16
_SAMPLES_PER_SLICE = 8
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Sort keys, all ascending with nulls first. Negate a numeric key to sort descending.
SortOrder = Sequence[str]


def assign_range_slices(
    df: DataFrame, row_count: int, keys: Sequence[str], order: SortOrder
) -> tuple[DataFrame, KeySet]:
    """Return ``df`` with ``SLICE_COLUMN`` added, and the groups that contain a slice boundary.

    Slice numbers are non-decreasing when sorted by ``keys`` and ``order``.
    ``df`` is scanned once for a bounded sample, so it should be cheap to scan.
    """
    keyed_df = df.selectExpr("*", f"{_sort_key_sql(df, [*keys, *order])} AS _point")
    target_samples = _SAMPLES_PER_SLICE * min(
        _SLICES_PER_TASK * shuffle_width(df), MAX_SLICES
    )
    sample = (
        keyed_df.sample(min(1.0, target_samples / max(row_count, 1)), seed=0)
        .orderBy("_point")
        .select(
            to_json("_point", _TIMESTAMP_FORMAT_OPTIONS),
            xxhash64(*keys) if keys else lit(0),
        )
        .take(2 * target_samples)
    )
    levels = (min(len(sample), target_samples - 1) // _SAMPLES_PER_SLICE).bit_length()
    slice_count = 2**levels
    boundaries = [
        sample[len(sample) * index // slice_count] for index in range(1, slice_count)
    ]
    sliced_df = _with_slice(keyed_df, [sort_key for sort_key, _ in boundaries], levels)
    boundaries_per_group = Counter(key_hash for _, key_hash in boundaries)
    split_groups = KeySet(
        {
            key_hash: count / slice_count
            for key_hash, count in boundaries_per_group.items()
        }
    )
    return sliced_df.select(*df.columns, SLICE_COLUMN), split_groups


def _sort_key_sql(df: DataFrame, order: SortOrder) -> str:
    """Return a SQL struct of the sort keys.

    Low-precision decimals are cast to doubles, which sort identically but compare faster.
    """
    fields = []
    for index, (key, field) in enumerate(zip(order, df.selectExpr(*order).schema)):
        is_short_decimal = (
            isinstance(field.dataType, DecimalType) and field.dataType.precision <= 15
        )
        fields.append(
            f"double({key}) AS k{index}" if is_short_decimal else f"{key} AS k{index}"
        )
    return f"struct({', '.join(fields)})"


def _with_slice(keyed_df: DataFrame, boundaries: list[str], levels: int) -> DataFrame:
    """Assign each ``_point`` a slice by binary search of the boundaries, one comparison per level.

    Boundaries are JSON-encoded so that sort keys of any type fit in a single literal in the plan.
    Level 0 of the tree holds the median boundary, level 1 the medians of the two halves, and so on.
    """
    tree = [
        boundaries[2**height - 1 :: 2 ** (height + 1)]
        for height in reversed(range(levels))
    ]
    tree_json = "[" + ",".join(f"[{','.join(nodes)}]" for nodes in tree) + "]"
    tree_type = ArrayType(ArrayType(keyed_df.schema["_point"].dataType))
    # The result must not be nullable: a join would push a null check down through the levels,
    # doubling the expression size at each one.
    search_exprs = (
        f"2 * _node{level} + if(_point > _tree[{level}][_node{level}], 1, 0) AS _node{level + 1}"
        for level in range(levels)
    )
    with_tree_df = keyed_df.withColumn(
        "_tree", from_json(lit(tree_json), tree_type, _TIMESTAMP_FORMAT_OPTIONS)
    )
    return with_tree_df.selectExpr(
        "*", "0 AS _node0", *search_exprs, f"_node{levels} AS {SLICE_COLUMN}"
    )


def _window_spec_sql(keys: Sequence[str], order: SortOrder) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"{partition_clause} ORDER BY {', '.join(order)}"


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped, ordered rows for computing window measures. Created by ``ordered_groups``."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: SortOrder
    _is_cut: Column | None

    @property
    def rows(self) -> DataFrame:
        """The rows with all measure columns added so far."""
        return self._rows if self._is_cut is None else self._rows.drop(SLICE_COLUMN)

    def where(self, condition: str) -> OrderedGroups:
        """Filter the rows. Later measures see only matching rows and need no extra shuffle."""
        return replace(self, _rows=self._rows.where(condition))

    def measure(self, **measures: WindowMeasure) -> OrderedGroups:
        """Add one column for each measure."""
        is_sliced = self._is_cut is not None
        partition_keys = [SLICE_COLUMN, *self._keys] if is_sliced else self._keys
        window = _window_spec_sql(partition_keys, self._order)
        window_exprs = (
            f"{measure.within(window)} AS {name}" for name, measure in measures.items()
        )
        df = self._rows.selectExpr("*", *window_exprs)
        if is_sliced:
            join_condition = expr(
                " AND ".join(f"{key} <=> _carried.{key}" for key in partition_keys)
            )
            df = df.join(broadcast(self._carried(measures)), join_condition, "left")
        measure_cols = {
            name: expr(
                measure.combined(name, f"_carried.{name}" if is_sliced else "NULL")
            )
            for name, measure in measures.items()
        }
        return replace(self, _rows=df.withColumns(measure_cols).drop("_carried"))

    def _carried(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Compute the values carried over from other slices for groups that span a boundary.

        Returns one row per slice and group: at most two per slice, regardless of the data.
        """
        partition_keys = [SLICE_COLUMN, *self._keys]
        sort_key = f"struct({', '.join(self._order)})"
        slice_window = _window_spec_sql(self._keys, [SLICE_COLUMN])
        summary_cols = (
            expr(f"{m.summary(sort_key)} AS {name}") for name, m in measures.items()
        )
        carry_exprs = [
            f"{m.carried(name, slice_window)} AS {name}" for name, m in measures.items()
        ]
        summaries_df = (
            self._rows.where(self._is_cut).groupBy(*partition_keys).agg(*summary_cols)
        )
        # Merge partial aggregates in parallel; only the few merged rows go to a single partition.
        single_partition_df = summaries_df.repartition(1)
        return single_partition_df.selectExpr(
            f"struct({', '.join(partition_keys + carry_exprs)}) AS _carried"
        )


def ordered_groups(
    df: DataFrame, keys: Sequence[str], order: SortOrder, hot: KeySet | None = None
) -> OrderedGroups:
    """Group by ``keys`` (empty for one global group) and sort by ``order``, which must not tie.

    If ``hot`` is an empty ``KeySet``, standard windows are used. Otherwise ``df`` is eagerly
    materialized to the shared scratch directory, because it will be sampled and read twice.
    """
    if hot is not None and not hot:
        return OrderedGroups(df, keys, order, None)
    sliced_df, split_groups = assign_range_slices(
        *materialize_with_count(df), keys, order
    )
    return OrderedGroups(
        sliced_df, keys, order, split_groups.holds(*keys) if keys else lit(True)
    )


def with_window_measures(
    df: DataFrame, keys: Sequence[str], order: SortOrder, **measures: WindowMeasure
) -> DataFrame:
    """Add one column per window measure, partitioned by ``keys`` and sorted by ``order``."""
    return ordered_groups(df, keys, order).measure(**measures).rows
