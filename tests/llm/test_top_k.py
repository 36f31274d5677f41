from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from arrears.llm import queries, queries_sql
from arrears.llm.top_k import BlockIndex, to_fixed_point, top_inner_products
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import frame, fetch_sql_rows

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors, k):
    for query_id, query in vectors.items():
        candidates = (
            (vec_id, vector) for vec_id, vector in vectors.items() if vec_id != query_id
        )
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize("scale", [1, 10**8 + 1])
def test_tiled_block_search_matches_brute_force(spark, scale):
    rng = random.Random(1)
    vectors = {
        n: [scale * rng.randint(-3, 3) for _ in range(4)] for n in range(-20, 130)
    }
    vectors |= {n: [3, 3, -3, 3] for n in range(200, 275)} | {
        300: [],
        301: [2],
        302: [1] * 9,
    }
    edge_case_rows = [(None, [9] * 4), (400, None), (401, [9, None]), (0, vectors[0])]
    vectors_df = frame(spark, [*vectors.items(), *edge_case_rows], SCHEMA)
    result_df = top_inner_products(
        vectors_df, vectors_df, 5, block_rows=4, segment_rows=50, batch_rows=90
    )
    assert_same_rows(collect_rows(result_df), list(brute_force_top_k(vectors, 5)))


def test_search_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = np.repeat(100 * np.eye(16), 128, axis=0) + rng.integers(-3, 4, (2048, 16))
    index = BlockIndex(np.arange(2048), rng.permutation(vectors), block_rows=32)
    hits = index.search(np.array([-1]), vectors[:1], 5)
    assert hits["score"].to_pylist() == sorted(vectors @ vectors[0], reverse=True)[:5]
    assert index.blocks_scored <= 16


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors_df = frame(spark, [(1, [1]), (2, [-1])], SCHEMA)
    empty_df = frame(spark, [], SCHEMA)
    assert_same_rows(
        collect_rows(top_inner_products(vectors_df, vectors_df, 5)),
        [(1, 1, 2, -1), (2, 1, 1, -1)],
    )
    assert top_inner_products(vectors_df, empty_df, 5).isEmpty()
    assert top_inner_products(empty_df, vectors_df, 5).isEmpty()


def test_large_scores_are_exact_and_saturate_on_overflow(spark):
    vectors_df = frame(spark, [(1, [2**40 + 1]), (2, [-3]), (3, [2**40])], SCHEMA)
    result_df = top_inner_products(vectors_df.where("vec_id = 1"), vectors_df, 5)
    assert_same_rows(
        collect_rows(result_df), [(1, 1, 3, 2**63 - 1), (1, 2, 2, -3 * (2**40 + 1))]
    )


def test_to_fixed_point_converts_only_finite_vectors(spark):
    vectors = [
        [0.5, -0.001],
        [],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf],
    ]
    vectors_df = frame(spark, enumerate(vectors), "n int, vector array<float>").orderBy(
        "n"
    )
    actual = vectors_df.select(to_fixed_point(col("vector"), 256)).collect()
    assert [vector for vector, in actual] == [[128, -1], [], *[None] * 5]


def test_nearest_embeddings_match_sql(spark, data_dir):
    input_dir = data_dir / "sf0.001"
    result_df = queries.nearest_embeddings(spark, str(input_dir))
    assert_same_rows(
        collect_rows(result_df),
        fetch_sql_rows(queries_sql.NEAREST_EMBEDDINGS, input_dir),
    )
