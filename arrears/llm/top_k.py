"""Exact top-k search by integer inner product, with block-max pruning.

Based on Mallia, Suel and Tonellotto, "Faster learned sparse retrieval with block-max pruning"
(2024), extended with block minima to support negative components. Candidates are hash-partitioned
into segments and queries into batches. Each (batch, segment) pair forms a cogroup of bounded size,
so neither side is broadcast and both can be arbitrarily large.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from arrears.llm.shipping import prepare_workers
from arrears.sources.scratch import materialize_with_count

_NO_SCORE = -np.iinfo(np.int64).max
_QUERY_BATCH_SIZE = 128
_HITS_SCHEMA = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))


def to_fixed_point(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null unless all are finite."""
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(doubles, lambda x: floor(scale * x)))


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table to a matrix with one vector per row, zero-padded to a common width."""
    vectors = [table["vector"].combine_chunks() for table in tables]
    lengths = [column.value_lengths().to_numpy() for column in vectors]
    positions = np.arange(max(1, *(length.max() for length in lengths)))
    matrices = [np.zeros((len(column), len(positions)), np.int64) for column in vectors]
    for matrix, column, length in zip(matrices, vectors, lengths):
        matrix[positions < length[:, None]] = column.flatten().to_numpy()
    return matrices


def _select_exact_dtype(queries: np.ndarray, candidates: np.ndarray) -> type:
    """Return the fastest dtype that represents every score and bound exactly."""
    max_score = np.abs(queries.astype(float)).max(0) @ np.abs(
        candidates.astype(float)
    ).max(0)
    for dtype, bits in (np.float32, 24), (np.float64, 52), (np.int64, 63):
        if max_score < 2**bits:
            return dtype
    return object


def _as_scores(products: np.ndarray) -> np.ndarray:
    clipped = (
        products.clip(_NO_SCORE + 1, -_NO_SCORE)
        if products.dtype == object
        else products
    )
    return clipped.astype(np.int64)


def _order_by_similarity(
    vectors: np.ndarray, rows: np.ndarray, block_rows: int
) -> np.ndarray:
    """Order row indices so that similar vectors share a block, which tightens the score bounds.

    Splits recursively near the mean of the highest-variance dimension.
    """
    if len(rows) <= block_rows:
        return rows
    values = vectors[rows, vectors[rows].var(axis=0).argmax()]
    num_blocks = math.ceil(len(rows) / block_rows)
    # Split on a block boundary and limit the imbalance to keep the recursion shallow.
    min_blocks = math.ceil(num_blocks / 16)
    split = np.clip(
        round(np.sum(values < values.mean()) / block_rows),
        min_blocks,
        num_blocks - min_blocks,
    )
    parts = np.split(rows[np.argsort(values)], [split * block_rows])
    return np.concatenate(
        [_order_by_similarity(vectors, part, block_rows) for part in parts]
    )


class BlockIndex:
    """A segment split into blocks, each with a forward index and per-dimension min/max values."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int):
        order = _order_by_similarity(
            vectors.astype(float), np.arange(len(ids)), block_rows
        )
        blocks = np.pad(order, (0, -len(ids) % block_rows), "edge").reshape(
            -1, block_rows
        )
        self.is_padding = np.arange(blocks.size).reshape(blocks.shape) >= len(ids)
        self.ids = ids[blocks]
        self.forward = vectors[blocks]
        self.maxima, self.minima = self.forward.max(axis=1), self.forward.min(axis=1)
        self.blocks_scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> pa.RecordBatch:
        """Return the top ``k`` hits per query. Each iteration scores one block per active query."""
        positive = queries.clip(min=0)
        negative = queries.clip(max=0)
        upper_bounds = _as_scores(positive @ self.maxima.T + negative @ self.minima.T)
        top_scores = np.full((len(queries), k), _NO_SCORE)
        top_ids = np.zeros_like(top_scores)
        active = np.arange(len(queries))
        for next_block in np.argsort(-upper_bounds, axis=1).T:
            # Don't prune a block whose bound ties the kth score: it may contain a smaller ID.
            active = active[
                upper_bounds[active, next_block[active]] >= top_scores[active, -1]
            ]
            if not len(active):
                break
            block = next_block[active]
            self.blocks_scored += len(block)
            scores = _as_scores(self.forward[block] @ queries[active, :, None])[:, :, 0]
            scores[
                self.is_padding[block] | (self.ids[block] == query_ids[active, None])
            ] = _NO_SCORE
            can_improve = scores.max(axis=1) >= top_scores[active, -1]
            to_update = active[can_improve]
            merged_scores = np.hstack([top_scores[to_update], scores[can_improve]])
            merged_ids = np.hstack([top_ids[to_update], self.ids[block[can_improve]]])
            top_indices = np.lexsort((merged_ids, -merged_scores))[:, :k]
            top_scores[to_update] = np.take_along_axis(
                merged_scores, top_indices, axis=1
            )
            top_ids[to_update] = np.take_along_axis(merged_ids, top_indices, axis=1)
        hit = top_scores != _NO_SCORE
        return pa.record_batch(
            [query_ids[hit.nonzero()[0]], top_ids[hit], top_scores[hit]],
            schema=_HITS_SCHEMA,
        )


def _assign_partitions(
    df: DataFrame, col_name: str, rows_per_partition: int
) -> tuple[DataFrame, Column]:
    """Deduplicate vectors by ID and add a hash partition ID as ``col_name``.

    Also returns a generator column that explodes to every partition ID.
    """
    deduped_df, row_count = materialize_with_count(
        df.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
        )
        .where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    num_partitions = max(1, math.ceil(row_count / rows_per_partition))
    partition_ids = explode(sequence(lit(0), lit(num_partitions - 1))).alias(col_name)
    return (
        deduped_df.withColumn(
            col_name, pmod(xxhash64("vec_id"), num_partitions).cast("int")
        ),
        partition_ids,
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 64,
    segment_rows: int = 16_384,
    batch_rows: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` candidates for each query by inner product.

    Both inputs need a ``vec_id`` and an integer ``vector``. The output columns are ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``score``.

    Within a segment, a query scans blocks in descending order of their score upper bound and stops
    once the bound falls below its kth score. The size parameters affect only speed and memory use.
    Candidates are shuffled once per batch and queries once per segment, so set ``batch_rows`` and
    ``segment_rows`` as high as task memory allows.

    Ties are broken by the smaller ID, and a query never matches its own ID. Rows with a null ID,
    vector or component are dropped. Duplicate IDs are deduplicated, keeping the greatest vector.
    Shorter vectors, including empty ones, are zero-padded. Scores that overflow 64 bits are
    clamped. If either input is empty, the result is empty.
    """
    if min(k, block_rows, segment_rows, batch_rows) < 1:
        raise ValueError("k and all sizes must be positive")

    def search_segment(batch: pa.Table, segment: pa.Table) -> pa.Table:
        if not (batch.num_rows and segment.num_rows):
            return _HITS_SCHEMA.empty_table()
        query_matrix, candidate_matrix = _to_padded_matrices(batch, segment)
        dtype = _select_exact_dtype(query_matrix, candidate_matrix)
        index = BlockIndex(
            segment["vec_id"].to_numpy(), candidate_matrix.astype(dtype), block_rows
        )
        offsets = range(_QUERY_BATCH_SIZE, len(query_matrix), _QUERY_BATCH_SIZE)
        chunks = zip(
            np.split(batch["vec_id"].to_numpy(), offsets),
            np.split(query_matrix, offsets),
        )
        hits = (index.search(ids, vectors.astype(dtype), k) for ids, vectors in chunks)
        return pa.Table.from_batches(hits, _HITS_SCHEMA)

    prepare_workers(queries.sparkSession)
    batches, all_batch_ids = _assign_partitions(queries, "batch", batch_rows)
    segments, all_segment_ids = _assign_partitions(candidates, "segment", segment_rows)
    hits = (
        batches.select("*", all_segment_ids)
        .groupBy("batch", "segment")
        .cogroup(segments.select("*", all_batch_ids).groupBy("batch", "segment"))
        .applyInArrow(search_segment, "query_id bigint, vec_id bigint, score bigint")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        f"rank <= {k:d}"
    )
