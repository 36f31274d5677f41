"""Hamming similarity search over 64-bit fingerprints using the general pigeonhole principle.

The bits are split into m partitions, with thresholds of at least -1 that sum to
``max_distance - m + 1``. Any two fingerprints within ``max_distance`` are then within the threshold
on at least one partition (Qin et al., "GPH: similarity search in Hamming space", 2018). Thresholds
are chosen per fingerprint, to skip partitions where its value is common and widen the search where
it is rare. Cost estimates affect only performance, never correctness.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bit_count, expr, first

from arrears.llm.shipping import prepare_workers
from arrears.operators.dedup import union_all
from arrears.operators.skew import find_column_hot_keys, salted_join
from arrears.sources.scratch import materialize

FINGERPRINT_BITS = 64
# Buckets with more fingerprints than this are not compared pairwise.
BUCKET_SIZE = 64

_HISTOGRAM_BITS = 11


def _unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints[:, None] >> np.arange(FINGERPRINT_BITS)) & 1


def _value(bits: np.ndarray, group: np.ndarray) -> np.ndarray:
    return bits[:, group] @ (1 << np.arange(len(group)))


def _build_bitmask(bits: Sequence[int]) -> int:
    return int(np.left_shift(1, np.array(bits, np.int64)).sum())


def _build_flip_masks(bits: Sequence[int], most: int) -> list[int]:
    """Return all XOR masks that flip up to ``most`` of the given bit positions."""
    return [
        _build_bitmask(subset)
        for size in range(most + 1)
        for subset in combinations(bits, size)
    ]


def _total(
    fingerprints: DataFrame, count: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``count`` to each batch of fingerprint bits and sum the fixed-shape result arrays."""
    zeros = count(np.zeros((0, FINGERPRINT_BITS), np.int64)).astype(np.int64)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_counts = (
            count(_unpack_bits(batch["fingerprint"].to_numpy())) for batch in batches
        )
        counts = sum(batch_counts, zeros).astype(np.int64).ravel()
        yield pa.record_batch(
            {"cell": counts.nonzero()[0], "count": counts[counts > 0]}
        )

    cells = (
        fingerprints.mapInArrow(sum_partition, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
    )
    totals = zeros.copy()
    for cell, value in cells.collect():
        totals.flat[cell] = value
    return totals


def partition_bits_by_correlation(
    cooccurrence: np.ndarray, rows: int, parts: int
) -> list[list[int]]:
    """Split the bits into evenly sized partitions, greedily adding the most correlated bit to each.

    ``cooccurrence[i, j]`` counts the rows with both bits set. Grouping correlated bits confines
    their skew to one partition, which a threshold of -1 can then skip.
    """
    frequencies = cooccurrence / max(rows, 1)
    covariance = frequencies - np.outer(frequencies.diagonal(), frequencies.diagonal())
    stddev = np.sqrt(covariance.diagonal()) + 1e-9
    correlation = np.abs(covariance / np.outer(stddev, stddev))
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for remaining_parts in range(parts, 0, -1):
        selected: list[int] = []
        for _ in range(len(unassigned) // remaining_parts):
            affinity = correlation[np.ix_(unassigned, selected or unassigned)].sum(
                axis=1
            )
            selected.append(unassigned.pop(affinity.argmax()))
        partitions.append(selected)
    return partitions


def optimize_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the per-partition thresholds that minimize each row's cost, using dynamic programming.

    ``costs[partition, row, level]`` is the cost of threshold ``level - 1``. Each row's levels must
    sum to the maximum level.
    """
    parts, rows, levels = costs.shape
    min_costs = costs[0]
    choices = [np.broadcast_to(np.arange(levels), (rows, levels))]
    for cost in costs[1:]:
        candidate_costs = np.full((rows, levels, levels), np.inf)
        for level in range(levels):
            candidate_costs[:, level:, level] = (
                min_costs[:, : levels - level] + cost[:, level, None]
            )
        min_costs = candidate_costs.min(axis=2)
        choices.append(candidate_costs.argmin(axis=2))
    best_levels = np.zeros((parts, rows), np.int64)
    remaining = np.full(rows, levels - 1)
    for part in reversed(range(parts)):
        best_levels[part] = choices[part][np.arange(rows), remaining]
        remaining -= best_levels[part]
    return best_levels - 1


@dataclass(frozen=True)
class BitPartition:
    """A set of bit positions, split into groups small enough to histogram.

    ``nearby[group][value, distance]`` is the fraction of rows at that Hamming distance from
    ``value``.
    """

    groups: Sequence[np.ndarray]
    nearby: Sequence[np.ndarray]

    @property
    def bits(self) -> list[int]:
        return np.concatenate(self.groups).tolist()

    def costs(self, bits: np.ndarray, rows: int) -> np.ndarray:
        """Estimate each fingerprint's cost (probes plus candidates) at thresholds -1, 0, 1, ...

        Groups are assumed to be independent, so their distance distributions are convolved.
        """
        values = (_value(bits, group) for group in self.groups)
        pmf, *other_pmfs = (
            histogram[value] for histogram, value in zip(self.nearby, values)
        )
        distances = range(pmf.shape[1])
        for other_pmf in other_pmfs:
            convolved = [
                (pmf[:, : dist + 1] * other_pmf[:, dist::-1]).sum(axis=1)
                for dist in distances
            ]
            pmf = np.column_stack(convolved)
        probe_counts = [math.comb(len(self.bits), dist) for dist in distances]
        return np.pad((rows * pmf + probe_counts).cumsum(axis=1), ((0, 0), (1, 0)))


def _compute_distance_histogram(
    frequencies: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    values = np.arange(1 << width)
    histogram = np.zeros((1 << width, max_distance + 1))
    for mask in _build_flip_masks(range(width), max_distance):
        histogram[:, mask.bit_count()] += frequencies[values ^ mask]
    return histogram


def plan_partitions(
    fingerprints: DataFrame, rows: int, max_distance: int, parts: int
) -> list[BitPartition]:
    """Partition the bits and compute their histograms in two passes over all fingerprints."""
    cooccurrence = _total(
        fingerprints, lambda bits: bits.T.astype(float) @ bits.astype(float)
    )
    partition_groups = [
        np.array_split(bits, math.ceil(len(bits) / _HISTOGRAM_BITS))
        for bits in partition_bits_by_correlation(cooccurrence, rows, parts)
    ]

    def compute_histograms(bits: np.ndarray) -> np.ndarray:
        values = (
            _value(bits, group) for groups in partition_groups for group in groups
        )
        return np.stack(
            [np.bincount(value, minlength=1 << _HISTOGRAM_BITS) for value in values]
        )

    frequencies = iter(_total(fingerprints, compute_histograms) / max(rows, 1))
    return [
        BitPartition(
            groups,
            [
                _compute_distance_histogram(next(frequencies), len(group), max_distance)
                for group in groups
            ],
        )
        for groups in partition_groups
    ]


def _generate_probes(
    fingerprints: DataFrame, rows: int, partitions: Sequence[BitPartition]
) -> DataFrame:
    """Pair each ``fingerprint`` with every ``bucket`` to probe under its thresholds."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_fingerprints = batch["fingerprint"].to_numpy()
            bits = _unpack_bits(batch_fingerprints)
            partition_thresholds = optimize_thresholds(
                np.stack([part.costs(bits, rows) for part in partitions])
            )
            for partition, thresholds in zip(partitions, partition_thresholds):
                for threshold in np.unique(thresholds[thresholds >= 0]):
                    selected = batch_fingerprints[thresholds == threshold]
                    values = selected & _build_bitmask(partition.bits)
                    for mask in _build_flip_masks(partition.bits, threshold):
                        yield pa.record_batch(
                            {"fingerprint": selected, "bucket": values ^ mask}
                        )

    return fingerprints.mapInArrow(
        generate_batches, "fingerprint bigint, bucket bigint"
    )


def _link_by_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges with the same connected components as a pairwise comparison, at linear cost.

    Two fingerprints within ``max_distance`` share a midpoint within half that distance (rounded up)
    of both. Each fingerprint is expanded to all its possible midpoints and linked to the
    fingerprint nearest each one. If two fingerprints are within ``max_distance`` via a midpoint,
    both are also within ``max_distance`` of its nearest fingerprint.
    """
    masks = ", ".join(
        f"{mask}L"
        for mask in _build_flip_masks(
            range(FINGERPRINT_BITS), math.ceil(max_distance / 2)
        )
    )
    exploded = fingerprints.selectExpr(
        "fingerprint AS a", f"explode(array({masks})) AS flip"
    )
    midpoint_window = Window.partitionBy(expr("a ^ flip")).orderBy(
        bit_count("flip"), "a"
    )
    edges = exploded.select("a", first("a").over(midpoint_window).alias("b"))
    return edges.where(f"bit_count(a ^ b) BETWEEN 1 AND {max_distance:d}")


def find_hamming_edges(
    fingerprints: DataFrame, rows: int, max_distance: int, parts: int | None = None
) -> DataFrame:
    """Find edges (``a``, ``b``) within ``max_distance`` with the connectivity of all such pairs.

    ``fingerprints`` holds ``rows`` distinct ``fingerprint`` values and is scanned several times. By
    default, ``parts`` is chosen so that random fingerprints give about one row per bucket.

    Each probe is verified against the members of its bucket. For oversized buckets, the members
    and all probing fingerprints are instead connected by ``_link_by_midpoints``. This keeps large
    clusters of near-duplicates connected without comparing every pair.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"max_distance must be at least 0 and below {FINGERPRINT_BITS}"
        )
    prepare_workers(fingerprints.sparkSession)
    fingerprints = fingerprints.select("fingerprint")
    parts = parts or min(
        max_distance + 1, max(2, FINGERPRINT_BITS // max(rows.bit_length(), 1))
    )
    partitions = plan_partitions(fingerprints, rows, max_distance, parts)
    # Bit partitions are disjoint, so their masked values can share one column.
    bucket_exprs = ", ".join(
        f"fingerprint & {_build_bitmask(partition.bits)}L" for partition in partitions
    )
    index = fingerprints.selectExpr(
        "fingerprint AS other", f"explode(array({bucket_exprs})) AS bucket"
    )
    hot_keys = find_column_hot_keys(index, "bucket")
    bucket_sizes = index.groupBy("bucket").count()
    oversized_buckets = materialize(
        bucket_sizes.where(f"count > {BUCKET_SIZE}").select("bucket")
    )

    def join_oversized_buckets(how: str) -> DataFrame:
        return salted_join(
            index, oversized_buckets, "bucket", how, hot=hot_keys, spread_by="other"
        )

    # Represent each oversized bucket as a single row with a null member.
    pruned_index = union_all([join_oversized_buckets("anti"), oversized_buckets])
    probes = _generate_probes(fingerprints, rows, partitions)
    matches = materialize(
        salted_join(
            probes,
            pruned_index,
            "bucket",
            "inner",
            hot=hot_keys,
            spread_by="fingerprint",
        )
        .selectExpr("fingerprint AS a", "other AS b")
        .where(f"b IS NULL OR (b < a AND bit_count(a ^ b) <= {max_distance:d})")
    )
    fallback_fingerprints = (
        join_oversized_buckets("semi")
        .select("other")
        .union(matches.where("b IS NULL").select("a"))
    )
    midpoint_edges = _link_by_midpoints(
        fallback_fingerprints.toDF("fingerprint").distinct(), max_distance
    )
    return materialize(matches.where("b IS NOT NULL").union(midpoint_edges))
