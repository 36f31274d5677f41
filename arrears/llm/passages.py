"""Substring deduplication: find passages that occur in an earlier document, using MinHash LSH.

Candidate paragraphs are found by LSH banding, verified by exact Jaccard similarity, and clustered
by connected components; each cluster is kept only in its earliest document. Paragraph matching
misses passages that are embedded in a longer paragraph or span several short ones. To catch those,
every sliding window of words also gets a single-band signature, and candidate windows are verified
by exact match.

The candidate search shuffles only hashes and word offsets. Text is re-read only for candidate
passages, after exact duplicates have been collapsed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    size,
    struct,
)

from arrears.llm.columns import encode_utf8
from arrears.llm.frames import (
    wrap_row_struct,
    join_group_aggregates,
    flag_candidate_ids,
    split_by_ids,
    unwrap_row_struct,
)
from arrears.llm.jaccard import find_jaccard_edges
from arrears.llm.minhash import LshBanding, HashedWords
from arrears.llm.shipping import prepare_workers
from arrears.operators.dedup import union_all
from arrears.operators.graph import connected_components
from arrears.operators.skew import find_column_hot_keys, salted_join, with_group_totals
from arrears.parallel import run_concurrently
from arrears.sources.scratch import materialize

_TEXT_KEY_COLUMNS = ["doc_id", "version"]
_SPAN_COLUMNS = [*_TEXT_KEY_COLUMNS, "start", "end"]
_SIGNATURE_SCHEMA = """is_paragraph boolean, doc_id bigint, version bigint, start int, end int,
    id bigint, bands array<bigint>"""
_BYTES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class PassageDedupConfig:
    """Thresholds for detecting duplicate passages.

    A duplicate is an exact match of at least ``least_words`` consecutive words, or a paragraph (a
    line) at least that long whose shingle Jaccard similarity reaches ``similarity``. LSH bands use
    at most ``most_hashes`` hashes in total and are tuned so that a pair at the threshold collides
    with probability ``recall``, which rises for more similar pairs. Exact matches are never missed.
    """

    least_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    most_hashes: int = 64

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words <= self.least_words and 0 < self.similarity <= 1
        ):
            raise ValueError(
                "a shingle must fit a passage, and the similarity lie in (0, 1]"
            )

    @property
    def window_shingle_words(self) -> int:
        """Window shingle size: long enough to skip common phrases, short enough for few segments."""
        return max(1, self.least_words * 2 // 5)


def _add_text_version(docs: DataFrame) -> DataFrame:
    """Return each ``row`` with its ``doc_id``, its ``text`` as bytes, and a text ``version``.

    The version distinguishes texts that share an id. It is 0 for ids known to be unique, which adds
    almost no shuffle overhead.
    """
    rows = wrap_row_struct(
        docs, doc_id=col("doc_id").cast("bigint"), text=encode_utf8("text")
    )
    duplicate_ids = materialize(rows.groupBy("doc_id").count().where("count > 1"))
    return flag_candidate_ids(rows, duplicate_ids, "doc_id", "is_shared").selectExpr(
        "row", "doc_id", "text", "if(is_shared, xxhash64(text), 0) AS version"
    )


def _iter_hashed_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, HashedWords]]:
    """Yield batch slices sized to fit in the CPU cache, each with its hashed words."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // _BYTES_PER_BATCH
        )
        for start, end in pairwise(
            [*np.unique(slice_ids, return_index=True)[1], batch.num_rows]
        ):
            rows = batch.slice(start, end - start)
            yield rows, HashedWords(rows["text"].to_pylist())


def _build_hash_lists(hashes: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), hashes.ravel().view(np.int64)
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], repeats: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the span, LSH ``bands`` and content hash (``id``) of each paragraph and segment."""
    banding = LshBanding.tuned(repeats.similarity, repeats.recall, repeats.most_hashes)
    for docs, words in _iter_hashed_batches(batches):
        paragraphs = words.paragraphs(repeats.least_words)
        band_keys = banding.keys(*words.shingles(*paragraphs, repeats.shingle_words))
        *segments, min_hashes = words.stretches(
            repeats.least_words, repeats.window_shingle_words
        )
        for is_paragraph, (starts, ends), bands in [
            (True, paragraphs, band_keys),
            (False, segments, min_hashes[:, None]),
        ]:
            doc_indices = np.searchsorted(words.text_bounds, starts, "right") - 1
            yield pa.record_batch(
                {
                    "is_paragraph": np.full(len(starts), is_paragraph),
                    **{
                        name: docs[name].take(doc_indices) for name in _TEXT_KEY_COLUMNS
                    },
                    "start": (starts - words.text_bounds[doc_indices]).astype(np.int32),
                    "end": (ends - words.text_bounds[doc_indices]).astype(np.int32),
                    "id": words.digests(starts, ends).view(np.int64),
                    "bands": _build_hash_lists(
                        bands, np.arange(len(starts) + 1) * bands.shape[1]
                    ),
                }
            )


def _find_candidate_paragraphs(paragraphs: DataFrame) -> DataFrame:
    """Return one occurrence and the ``buckets`` of each paragraph sharing a band with another."""
    hot_keys = find_column_hot_keys(
        paragraphs.select(explode("bands").alias("band")), "band"
    )
    banded = (
        paragraphs.select("id", "bands")
        .distinct()
        .selectExpr("id", "explode(bands) AS band")
    )
    # Key buckets by their members, so a group that collides in several bands is compared only once.
    buckets = (
        with_group_totals(
            banded, "band", hot_keys, members=count("*"), bucket=bit_xor("id")
        )
        .where("members > 1")
        .groupBy("id")
        .agg(
            collect_set("bucket").alias("buckets"), F.sum("members").alias("centrality")
        )
    )
    first_occurrences = paragraphs.groupBy("id").agg(
        F.min(struct(*_SPAN_COLUMNS)).alias("place")
    )
    return materialize(
        buckets.join(first_occurrences, "id").selectExpr("* EXCEPT (place)", "place.*")
    )


def _find_candidate_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return segments with an exact match in an earlier document, and partial-overlap candidates.

    The candidates are segments that share a band with a different segment, each taken from the
    earliest document that contains it.
    """
    rows = segments.selectExpr(*_SPAN_COLUMNS, "id", "bands[0] AS band")
    aggregates = {
        "earliest": F.min("doc_id"),
        "latest": F.max("doc_id"),
        "least": F.min("id"),
        "greatest": F.max("id"),
    }
    cross_doc_segments = materialize(
        with_group_totals(
            rows, "band", find_column_hot_keys(rows, "band"), **aggregates
        )
        .where("earliest < latest")
        .selectExpr(
            *_SPAN_COLUMNS, "struct(band, id) AS content", "least < greatest AS varies"
        )
    )
    classified = materialize(
        join_group_aggregates(
            cross_doc_segments, "content", "doc_id", holder=F.min("doc_id")
        )
        .where("doc_id > holder OR varies")
        .selectExpr(*_SPAN_COLUMNS, "if(doc_id = holder, content.band, NULL) AS band")
    )
    return classified.where("band IS NULL").drop("band"), classified.where(
        "band IS NOT NULL"
    )


def _with_shingles(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """Add ``shingles``, the ordered hashes of each passage's shingles of ``width`` words."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, words in _iter_hashed_batches(batches):
            spans = pa.RecordBatch.from_struct_array(docs["wanted"].flatten())
            doc_indices = np.repeat(
                np.arange(docs.num_rows), docs["wanted"].value_lengths().to_numpy()
            )
            start, end, width = (
                spans[name].to_numpy() for name in ("start", "end", "width")
            )
            doc_start = words.text_bounds[doc_indices]
            doc_end = words.text_bounds[doc_indices + 1]
            shingles = words.shingles(
                doc_start + start, np.minimum(doc_start + end, doc_end), width
            )
            yield spans.append_column("shingles", _build_hash_lists(*shingles))

    passages_by_text = passages.groupBy(*_TEXT_KEY_COLUMNS).agg(
        collect_list(struct("*")).alias("wanted")
    )
    candidate_texts, _ = split_by_ids(texts, passages, "doc_id")
    schema = passages.withColumn(
        "shingles", lit(None).cast("array<bigint>")
    ).schema.toNullable()
    return candidate_texts.join(passages_by_text, _TEXT_KEY_COLUMNS).mapInArrow(
        compute_shingles, schema
    )


def _find_duplicate_paragraphs(
    paragraphs: DataFrame, candidates: DataFrame, similarity: float
) -> DataFrame:
    """Return the spans of paragraphs whose cluster also appears in an earlier document."""
    elements = array_distinct("shingles").alias("elements")
    edges = find_jaccard_edges(
        candidates.select("id", "buckets", "centrality", elements), similarity
    )
    clusters = materialize(connected_components(edges).toDF("id", "component"))
    spans = paragraphs.select("id", *_SPAN_COLUMNS)
    hot_keys = find_column_hot_keys(paragraphs, "id")
    members = materialize(
        salted_join(spans, clusters, "id", "inner", hot=hot_keys, spread_by="doc_id")
    )
    with_first_doc = join_group_aggregates(
        members, "component", "doc_id", keeper=F.min("doc_id")
    )
    return with_first_doc.where("doc_id > keeper").select(*_SPAN_COLUMNS)


def _find_duplicate_windows(candidates: DataFrame, width: int) -> DataFrame:
    """Return the windows of the candidate segments that also appear in an earlier document."""
    windows = candidates.selectExpr(
        *_TEXT_KEY_COLUMNS, "start", "band", "posexplode(shingles)"
    ).selectExpr(
        *_TEXT_KEY_COLUMNS, "start + pos AS start", "struct(col, band) AS content"
    )
    hot_keys = find_column_hot_keys(windows, "content")
    with_first_doc = with_group_totals(
        windows, "content", hot_keys, holder=F.min("doc_id")
    )
    duplicates = with_first_doc.where("doc_id > holder")
    return materialize(
        duplicates.selectExpr(*_TEXT_KEY_COLUMNS, "start", f"start + {width:d} AS end")
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text."""
    window = Window.partitionBy(*_TEXT_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", col("start") > prev_max_end)
        .withColumn("span", count_if("opens").over(window))
        .groupBy(*_TEXT_KEY_COLUMNS, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )


def _find_spans(versioned_docs: DataFrame, repeats: PassageDedupConfig) -> DataFrame:
    spark = versioned_docs.sparkSession
    prepare_workers(spark)
    texts = versioned_docs.select(*_TEXT_KEY_COLUMNS, "text").where(
        "doc_id IS NOT NULL"
    )
    signatures = materialize(
        texts.mapInArrow(
            partial(_compute_signatures, repeats=repeats), _SIGNATURE_SCHEMA
        )
    )
    paragraphs = signatures.where("is_paragraph")
    candidate_paragraphs, (duplicate_segments, candidate_segments) = run_concurrently(
        spark,
        lambda: _find_candidate_paragraphs(paragraphs),
        lambda: _find_candidate_segments(signatures.where("NOT is_paragraph")),
    )
    candidates = [
        candidate_paragraphs.withColumn("width", lit(repeats.shingle_words)),
        candidate_segments.withColumn("width", lit(repeats.least_words)),
    ]
    shingled = materialize(_with_shingles(texts, union_all(candidates)))
    verified_spans = run_concurrently(
        spark,
        lambda: _find_duplicate_paragraphs(
            paragraphs, shingled.where("band IS NULL"), repeats.similarity
        ),
        lambda: _find_duplicate_windows(
            shingled.where("band IS NOT NULL"), repeats.least_words
        ),
    )
    return _merged(union_all([duplicate_segments, *verified_spans]))


def find_repeated_spans(
    docs: DataFrame, repeats: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return the spans (``doc_id``, ``start``, ``end``) repeated from a document with a smaller id.

    Spans are zero-based, end-exclusive word offsets, and are never overlapping or adjacent.
    Passages repeated only within a single document are not reported.

    Null, empty and short texts have no spans, and rows with a null id are ignored. Different texts
    that share an id are not deduplicated against each other. Each has its own spans, with its
    ``xxhash64`` as ``version``; version 0 denotes an id's only text. Other columns are not read.
    """
    return _find_spans(_add_text_version(docs), repeats)


def cut_words(text: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    """Remove the words covered by ``spans``, which must be sorted.

    Of the whitespace before and after a span, the side with more line breaks is kept. Neither is
    kept if the span is at the start or end of the text.
    """
    byte_values = np.frombuffer(text, np.uint8)
    in_word = (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
    # Gap n is the whitespace before word n; the last gap follows the final word.
    gaps = np.r_[0, np.flatnonzero(np.diff(np.pad(in_word, 1))), len(text)].reshape(
        -1, 2
    )
    num_words, chunks, offset = len(gaps) - 1, [], 0
    for start, end in spans:
        before = slice(*gaps[min(start, num_words)])
        after = slice(*gaps[min(end, num_words)])
        gap = max(
            text[before], text[after], key=lambda whitespace: whitespace.count(b"\n")
        )
        chunks += text[offset : before.start], (
            gap if 0 < start and end < num_words else b""
        )
        offset = after.stop
    return b"".join([*chunks, text[offset:]])


def remove_repeated_passages(
    docs: DataFrame, repeats: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove the spans reported by ``find_repeated_spans`` from ``text``.

    Adds ``removed_spans`` and ``removed_words``, replacing existing columns with those names. No
    rows are dropped: a fully duplicated text becomes empty. Texts without spans, including nulls,
    are returned byte-for-byte unchanged.
    """

    @arrow_udf("binary")
    def remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        spans = map(zip, starts.to_pylist(), ends.to_pylist())
        return pa.array(map(cut_words, texts.to_pylist(), spans), texts.type)

    rows = _add_text_version(docs)
    spans_by_text = materialize(
        _find_spans(rows, repeats)
        .groupBy(*_TEXT_KEY_COLUMNS)
        .agg(
            expr("sort_array(collect_list(struct(start, end))) AS spans"),
            expr("sum(end - start) AS words"),
        )
    )
    candidate_rows, other_rows = split_by_ids(
        rows.drop("text"), spans_by_text, "doc_id"
    )
    spans = coalesce("spans", array())
    remaining_text = remove_spans(encode_utf8("row.text"), spans["start"], spans["end"])
    deduplicated = candidate_rows.join(
        spans_by_text, _TEXT_KEY_COLUMNS, "left"
    ).withColumn("rest", remaining_text)
    return unwrap_row_struct(
        union_all([deduplicated, other_rows]),
        text=expr("if(spans IS NULL, row.text, string(rest))"),
        removed_spans=size(spans),
        removed_words=coalesce("words", lit(0)),
    )
