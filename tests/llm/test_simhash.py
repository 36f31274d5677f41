from __future__ import annotations

import random
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from arrears.llm import hamming, queries, simhash
from arrears.sources.scratch import materialize
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    replace_words,
    frame,
    generate_text,
)

ALL_BITS = 2**64 - 1


def compute_expected_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_distance(fingerprints, max_distance):
    differing_bits = {
        (a, b): (fingerprints[a] ^ fingerprints[b]) & ALL_BITS
        for a, b in combinations(fingerprints, 2)
    }
    return [
        pair
        for pair, bits in differing_bits.items()
        if bits.bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "text",
    [
        *EDGE_CASE_TEXTS,
        "A b a B a",
        "É é É é",
        generate_text(1, 4),
        generate_text(1, 999),
    ],
)
def test_fingerprints_match_reference_implementation(text):
    assert simhash.fingerprint(
        (text or "").encode()
    ) & ALL_BITS == compute_expected_fingerprint(text)


def test_correlated_bits_share_a_partition():
    bits = np.tile(np.random.default_rng(1).integers(0, 2, (500, 4)), 16)
    partitions = hamming.partition_bits_by_correlation(bits.T @ bits, len(bits), 4)
    assert sorted(map(sorted, partitions)) == [
        list(range(first, 64, 4)) for first in range(4)
    ]


def test_threshold_allocation_minimizes_cost_with_full_recall():
    costs = np.random.default_rng(1).random((3, 50, 5)).cumsum(axis=2)
    valid_allocations = [
        levels for levels in product(range(5), repeat=3) if sum(levels) == 4
    ]
    for row, thresholds in enumerate(hamming.optimize_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            valid_allocations, key=lambda levels: costs[[0, 1, 2], row, levels].sum()
        )


def test_skips_low_selectivity_bit_partition(spark):
    skewed_fingerprint_expr = (
        f"shiftleft(xxhash64(id), 32) | id % 2 * {2**32 - 1} AS fingerprint"
    )
    fingerprints_df = spark.range(5_000).selectExpr(skewed_fingerprint_expr)
    partitions = hamming.plan_partitions(
        fingerprints_df, 5_000, max_distance=1, parts=2
    )
    bits = np.zeros((1, 64), np.int64)
    thresholds = hamming.optimize_thresholds(
        np.stack([part.costs(bits, 5_000) for part in partitions])
    )
    assert {
        min(part.bits): threshold for part, (threshold,) in zip(partitions, thresholds)
    } == {0: -1, 32: 1}


@pytest.mark.parametrize(
    ("distance", "parts", "bucket_size"), [(2, 3, 4), (2, 2, 999), (3, 3, 40)]
)
def test_hamming_components_match_brute_force(
    spark, tiny_hot_keys, monkeypatch, distance, parts, bucket_size
):
    monkeypatch.setattr(hamming, "BUCKET_SIZE", bucket_size)
    rng, values = random.Random(1), {0, 1, 2**63, ALL_BITS}
    for cluster_size in [250, 30, *[3] * 60]:
        center = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(64), rng.randint(1, 3)) for _ in range(cluster_size)
        )
        values |= {center ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    fingerprints = {value - 2**63: value for value in values}
    fingerprints_df = materialize(frame(spark, zip(fingerprints), "fingerprint bigint"))
    edges = hamming.find_hamming_edges(
        fingerprints_df, len(fingerprints), distance, parts
    ).collect()
    expected_pairs = find_pairs_within_distance(fingerprints, distance)
    assert set(map(frozenset, edges)) <= set(map(frozenset, expected_pairs))
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected_pairs
    )


def test_keeps_one_document_per_near_duplicate_group(spark):
    long_text = generate_text(1, 30_000)
    rows = [
        (5, long_text),
        (3, replace_words(long_text, [7], "x")),
        (4, long_text.upper()),
        (6, generate_text(2, 99)),
    ]
    rows += [(7, None), (8, " "), rows[3], rows[0], (None, "one"), (None, "another")]
    docs = documents(spark, rows)
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        collect_rows(deduped_df.select("doc_id")), [(3,), (6,), (7,), (None,), (None,)]
    )


def test_deduplicates_by_text_when_ids_are_duplicated_or_null(spark, tiny_hot_keys):
    first, second, third, fourth, fifth = (generate_text(seed, 99) for seed in range(5))
    canonical_rows = [
        (1, first),
        (1, second),
        (2, third),
        (None, fourth),
        (None, fifth),
    ]
    duplicate_rows = [(2, first), (2, second), (None, third), *[(None, fourth)] * 9]
    deduped_df = simhash.drop_near_duplicates(
        documents(spark, canonical_rows + duplicate_rows)
    )
    assert_same_rows(collect_rows(deduped_df.select("doc_id", "text")), canonical_rows)


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_sample_document_groups_match_brute_force(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    docs = queries.read_corpus_table(spark, input_dir).collect()
    fingerprints = {doc.doc_id: compute_expected_fingerprint(doc.text) for doc in docs}
    groups = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 2)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in fingerprints
    ]
    assert_same_rows(
        collect_rows(queries.near_duplicate_documents(spark, input_dir)), expected
    )
