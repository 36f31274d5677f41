"""Exact Jaccard similarity edges between sets in the same bucket, without enumerating all pairs.

Three stages progressively reduce the candidates, and yield the same connected components as an
all-pairs comparison:

1. Prune sets that have too many elements unique to them to reach the similarity threshold.
2. Compare each bucket member with the bucket's centre (its most central set). Matching members are
   connected through the centre and need no pairwise comparison, so a group of near-duplicates is
   resolved in linear time.
3. Compare only the remaining unmatched sets with the other members, in tiles of bounded size.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    size,
    struct,
)

from arrears.llm.frames import join_group_aggregates
from arrears.sources.scratch import materialize

TILE_SIDE = 256
_ELEMENTS_PER_BATCH = 4096

ColumnOrArray = Column | np.ndarray


def _meets_threshold(
    overlap: ColumnOrArray, size_sum: ColumnOrArray, threshold: Fraction
) -> ColumnOrArray:
    """Return whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _prune_unmatchable_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    unique_counts = (
        sets.select("id", explode("elements").alias("element"))
        .groupBy("element")
        .agg(expr("if(count(*) = 1, min(id), NULL) AS id"))
        .groupBy("id")
        .agg(count("*").alias("own"))
    )
    shared_count = size("elements") - coalesce("own", lit(0))
    can_match = _meets_threshold(
        shared_count, size("elements") + shared_count, threshold
    )
    return sets.join(unique_counts, "id", "left").where(can_match).drop("own")


def _compute_intersection_sizes(sets: pa.ListArray, rows: np.ndarray) -> np.ndarray:
    """Return the intersection size of each set indexed by ``rows`` with every other set."""
    set_indices = sets.value_parent_indices().to_numpy()
    _, elements, counts = np.unique(
        sets.flatten(), return_inverse=True, return_counts=True
    )
    is_shared = counts[elements] > 1
    set_indices = set_indices[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[elements[is_shared]]
    overlaps = np.zeros((len(rows), len(sets)), np.int64)
    width = np.count_nonzero(counts > 1)
    for start in range(0, width, _ELEMENTS_PER_BATCH):
        membership = np.zeros(
            (len(sets), min(width - start, _ELEMENTS_PER_BATCH)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + _ELEMENTS_PER_BATCH)
        membership[set_indices[in_batch], columns[in_batch] - start] = 1
        overlaps += (membership[rows] @ membership.T).astype(np.int64)
    return overlaps


def _link_unmatched_sets(compared: DataFrame, threshold: Fraction) -> DataFrame:
    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_numpy()
        sets = tile["elements"].combine_chunks()
        probes = np.flatnonzero(tile["asks"].to_numpy())
        sizes = sets.value_lengths().to_numpy()
        is_similar = _meets_threshold(
            _compute_intersection_sizes(sets, probes),
            sizes[probes, None] + sizes,
            threshold,
        )
        roots = ids.copy()
        for probe, matches in zip(probes, is_similar):
            roots[np.isin(roots, roots[matches])] = roots[probe]
        return pa.table({"a": ids[ids != roots], "b": roots[ids != roots]})

    candidates = (
        join_group_aggregates(
            compared, "bucket", "id", strays=count_if("is_stray"), members=count("*")
        )
        .where("strays > 0 AND members > 1")
        .withColumn("rows", ceil(col("strays") / TILE_SIDE))
        .withColumn("cols", ceil(col("members") / TILE_SIDE))
    )
    # Replicate each unmatched set as a probe (`asks`) across one row of the bucket's tile grid, and
    # each member down one column, so that every probe shares a tile with every member.
    tiles_expr = """concat(
        transform(sequence(0, rows - 1), row ->
            named_struct('row', row, 'col', pmod(xxhash64(id), cols), 'asks', false)),
        if(is_stray, transform(sequence(0, cols - 1), col ->
            named_struct('row', pmod(xxhash64(id), rows), 'col', col, 'asks', true)), array()))"""
    # Repartition explicitly, or Spark would reuse the join's partitioning for a bucket's tiles.
    return (
        candidates.selectExpr("bucket", "id", "elements", f"inline({tiles_expr})")
        .repartition("bucket", "row", "col")
        .groupBy("bucket", "row", "col")
        .applyInArrow(find_spanning_edges, "a bigint, b bigint")
    )


def find_jaccard_edges(sets: DataFrame, min_similarity: float) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the components of all similar pairs that share a bucket.

    ``sets`` should be cheap to read and have one row per ``id``, with its distinct ``elements``,
    its ``buckets``, and its ``centrality``, which should be high for a set similar to many others.
    """
    threshold = Fraction(min_similarity).limit_denominator()
    members = materialize(_prune_unmatchable_sets(sets, threshold)).withColumn(
        "bucket", explode("buckets")
    )
    centre = max_by(struct("id", "elements"), struct("centrality", "id"))
    overlap = size(array_intersect("elements", "centre.elements")).cast("bigint")
    matches_centre = _meets_threshold(
        overlap, size("elements") + size("centre.elements"), threshold
    )
    compared = materialize(
        join_group_aggregates(members, "bucket", "id", centre=centre)
        .where("id <> centre.id")
        .withColumn("is_stray", ~matches_centre)
        .selectExpr("bucket", "id", "elements", "centre.id AS centre", "is_stray")
    )
    centre_edges = compared.where("NOT is_stray").selectExpr("id AS a", "centre AS b")
    return materialize(centre_edges.union(_link_unmatched_sets(compared, threshold)))
