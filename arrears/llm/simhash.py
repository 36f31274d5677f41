"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Texts are scanned once to compute fingerprints. Fingerprints are deduplicated before the search in
``hamming``, so exact duplicates add no search cost.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from arrears.llm.columns import encode_utf8
from arrears.llm.frames import (
    wrap_row_struct,
    join_group_aggregates,
    split_by_ids,
    unwrap_row_struct,
)
from arrears.llm.hamming import FINGERPRINT_BITS, find_hamming_edges
from arrears.llm.shipping import prepare_workers
from arrears.operators.dedup import keep_first, union_all
from arrears.operators.graph import connected_components
from arrears.operators.skew import find_column_hot_keys, salted_join
from arrears.sources.scratch import materialize, materialize_with_count

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# This seed makes shingle hashes match Spark's ``xxhash64``.
SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingle hashes. Only ASCII letters are
    lowercased, and every occurrence of a shingle counts. A text shorter than ``shingle_words`` is
    treated as a single shingle; a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _assign_components(
    docs: DataFrame, row_key: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key (``name``), ``fingerprint``, and its group's smallest key (``leader``)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    prepare_workers(docs.sparkSession)
    doc_fingerprints = materialize(
        docs.select(
            row_key.alias("name"),
            compute_fingerprints(encode_utf8("text")).alias("fingerprint"),
        )
    )
    unique_fingerprints, count = materialize_with_count(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("name").alias("first"))
    )
    components = connected_components(
        find_hamming_edges(unique_fingerprints, count, max_distance)
    )
    members = materialize(
        unique_fingerprints.join(
            components.toDF("fingerprint", "component"), "fingerprint"
        )
    )
    min_keys = join_group_aggregates(
        members, "component", "fingerprint", smallest=F.min("first")
    )
    representatives = materialize(
        unique_fingerprints.join(
            min_keys.select("fingerprint", "smallest"), "fingerprint", "left"
        ).select("fingerprint", coalesce("smallest", "first").alias("leader"))
    )
    hot_keys = find_column_hot_keys(doc_fingerprints, "fingerprint")
    return salted_join(
        doc_fingerprints,
        representatives,
        "fingerprint",
        "inner",
        hot=hot_keys,
        spread_by="name",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``, and ``component_id`` is the smallest id in the connected component.

    Null and blank texts have fingerprint 0 and are matched like any other. Duplicate rows get
    identical results. Rows with a null id are matched but never supply the ``component_id``, so it
    is null for a group with only null ids. Other columns are not read. Empty input produces empty
    output.
    """
    groups = _assign_components(
        docs, col("doc_id").cast("bigint"), shingle_words, max_distance
    )
    return groups.selectExpr("name AS doc_id", "fingerprint", "leader AS component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each ``find_near_duplicate_groups`` group.

    Rows are keyed by id and text, so different texts that share an id are handled separately. Null
    ids sort last, and ties go to the text with the smaller ``xxhash64``. Duplicate rows are reduced
    to one. All columns are preserved. Empty input produces empty output.
    """
    row_key = struct(
        isnull("doc_id").alias("lacks_id"),
        coalesce(col("doc_id").cast("bigint"), lit(0)).alias("id"),
        xxhash64("text").alias("content"),
    )
    duplicate_keys = materialize(
        _assign_components(docs, row_key, shingle_words, max_distance)
        .groupBy("name")
        .agg(expr("any(name = leader) AS stays"), F.count("*").alias("rows"))
        .where("NOT stays OR rows > 1")
    )
    candidate_rows, other_rows = split_by_ids(
        wrap_row_struct(docs, name=row_key), duplicate_keys, "name"
    )
    deduplicated = keep_first(candidate_rows, ["name"], ["name"])
    return unwrap_row_struct(
        union_all(
            [
                other_rows,
                deduplicated.join(duplicate_keys.where("NOT stays"), "name", "anti"),
            ]
        )
    )
